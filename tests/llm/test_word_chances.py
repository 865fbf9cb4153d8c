"""The chance of a word in each language, against a sum over all ways to cut it into pieces."""

from dataclasses import replace

import numpy as np
import pytest

from triscore.llm import languages

PIECES = [b" ", b"a", b"b", b"c", b" a", b"ab", b"ba", b"bc", b"abc", b"cab", b" ab", b"bab", b"aa", b"abab"]


def summed(word, chances):
    """Products of the pieces' chances, summed over every segmentation of ``word``."""
    if not word:
        return 1.0
    return sum(chances[piece] * summed(word[len(piece) :], chances) for piece in chances if word.startswith(piece))


@pytest.mark.parametrize("bits", [1, 3, 20])
def test_chances_sum_over_all_segmentations(spark, monkeypatch, bits):
    # With few bits many pieces share a slot of the table.
    monkeypatch.setattr(languages, "_TABLE_BITS", bits)
    model = languages.train_languages(spark.createDataFrame([], "text string, lang string"), PIECES)
    chances = np.random.default_rng(3).uniform(0.01, 0.2, (len(PIECES), 2))
    places = np.argsort(languages._piece_hashes(sorted(PIECES)))
    model = replace(model, chances=chances[places])
    texts = [b" a", b" abab", b" cabbabc", b" aaaa", b" abcabcabab"]
    letters = np.full((len(texts), 12), ord(" "), np.uint8)
    for row, text in enumerate(texts):
        letters[row, : len(text)] = list(text)
    found = languages.word_chances(letters, np.array([len(text) for text in texts]), model)
    for language in range(2):
        known = dict(zip(sorted(PIECES), chances[:, language]))
        assert found[:, language] == pytest.approx([np.log(summed(text, known)) for text in texts])
