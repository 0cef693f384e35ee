import pytest

from plumeline.functions.stemming import stem


@pytest.mark.parametrize("word, expected", [
    ("scans", "scan"), ("plume", "plume"), ("thermal", "thermal"), ("absorption", "absorpt"),
    ("running", "run"), ("hopping", "hop"), ("generously", "generous"), ("caresses", "caress"),
    ("ponies", "poni"), ("ties", "tie"), ("cried", "cri"), ("agreed", "agre"),
    ("happily", "happili"), ("relational", "relat"), ("hopeful", "hope"), ("skies", "sky"),
    ("news", "news"), ("sensational", "sensat"), ("mapping", "map"), ("flies", "fli"),
])
def test_porter2(word, expected):
    assert stem(word) == expected
