"""Rendering answers as the command line and the question page show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_ids(cited: Column) -> Column:
    """``['a', 'b']``: the cited ids in order, each in single quotes."""
    inner = F.array_join(F.transform(cited, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return F.concat(F.lit("["), F.coalesce(inner, F.lit("")), F.lit("]"))


def certainty(confidence: Column) -> Column:
    """Confidence rounded half away from zero to 2 decimals, printed with 2; ``n/a`` when null.

    Spark rounds the decimal form of the double (0.125 gives 0.13), and the
    rounded value is then printed, so printing never rounds a second time.
    A null must not reach the formatter, which prints it as ``nu``.
    """
    return F.when(confidence.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2f", F.round(confidence, 2)))


def plain_report(answer: Column, cited: Column, confidence: Column, context: Column) -> Column:
    """The command line's report: answer, cited ids, certainty and the context."""
    return F.concat(
        F.lit("Answer: "), F.coalesce(answer, F.lit("")), F.lit(".\n"),
        F.lit("Document ID(s): "), quoted_ids(cited), F.lit(".\n"),
        F.lit("Certainty: "), certainty(confidence), F.lit("\n\n\n"),
        F.lit("Full Text (for debugging): "), F.coalesce(context, F.lit("")),
    )


def markdown_report(answer: Column, cited: Column, confidence: Column, context: Column,
                    threshold: float = 0.5) -> Column:
    """The question page: full Markdown when confident, else a hedged short form.

    The hedged form's wording, typo included, is the page's own text.
    """
    a = F.coalesce(answer, F.lit(""))
    ids = quoted_ids(cited)
    cert = certainty(confidence)
    confident = F.concat(
        F.lit("### Answer\nThe answer to your question is:\n"), a,
        F.lit("\n\n\n### Metadata\nMetadata of the answer:\n  - Document ID(s): "), ids,
        F.lit("\n  - Certainty: "), cert,
        F.lit("\n### Context\nHere is the context which was used to find the answer:\n"),
        F.coalesce(context, F.lit("")),
    )
    hedged = F.concat(
        F.lit("Sorry, I cannot answer this question, becasue I am not certain enough.\n"
              "This would be the answer if I was more certain:\n"), a,
        F.lit("\n (certainty: "), cert, F.lit(", docs: "), ids, F.lit(")\n"),
    )
    return F.when(F.coalesce(confidence >= threshold, F.lit(False)), confident).otherwise(hedged)
