import re

import numpy as np
import pyarrow as pa

from papersift.llm.words import ALPHANUMERIC, NOT_SPACE, Words, shingle_hashes, text_runs


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_and_shingles_equal_those_of_patterns(corpus):
    texts = [text for _, text in corpus]
    for members, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        for run_bytes in (1, 100, 10**9):
            seen, sets = {}, []
            for run in text_runs(pa.array(texts), run_bytes):
                words = Words(run, members)
                hashes = words.hashes()
                values, firsts = shingle_hashes(words, hashes, 3)
                for number in range(len(run)):
                    own = re.findall(pattern, _lower(texts[run.first + number]))
                    low, high = words.bounds[number], words.bounds[number + 1]
                    assert high - low == len(own)
                    for word, value in zip(own, hashes[low:high].tolist()):
                        assert seen.setdefault(word, value) == value
                    expected = {tuple(own[i : i + 3]) for i in range(max(len(own) - 2, min(len(own), 1)))}
                    found = np.unique(values[(firsts >= low) & (firsts < high)])
                    assert len(found) == len(expected)
                    sets.append(found)
            assert len(set(seen.values())) == len(seen)
            assert len(sets) == len(texts)


def test_empty_batch_has_no_runs():
    assert list(text_runs(pa.array([], pa.string()))) == []
