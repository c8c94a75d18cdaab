"""Word hashes, shingles, registers and chunks against plain Python versions."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quarry.llm.fingerprints import BINS, WIDTH, digest, inner_starts, likeness
from quarry.llm.passages import chunks
from quarry.llm.sketch import registers, similarity
from quarry.llm.words import shingles, word_hashes

raw = lambda text: np.frombuffer(text.encode(), np.uint8)
plain = lambda text: re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


@given(st.text("aB é\t\n日"), st.text("aB é\t\n日"))
def test_words_hash_alike_exactly_if_they_are_alike(a, b):
    codes = {}
    for text in (a, b):
        words, hashes = plain(text), word_hashes(raw(text)).tolist()
        assert len(words) == len(hashes)
        for word, code in zip(words, hashes):
            assert codes.setdefault(word, code) == code
    assert len(set(codes.values())) == len(codes)


@given(st.text("ab "))
def test_shingles(text):
    words = plain(text)
    size = min(2, len(words))
    runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()
    assert len(shingles(raw(text), 2)) == len(runs)


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    all_of = rng.integers(0, 2**63, 1000).astype(np.uint64)
    a, b = all_of[:900], all_of[100:]
    ra, rb = registers(a, 128), registers(b, 128)
    assert (np.maximum(ra, rb) == registers(all_of, 128)).all()
    assert abs(similarity(ra[None], rb[None], np.array([900]), np.array([900]))[0] - 0.8) < 0.15


def test_chunks_resist_insertions():
    words = [f"w{k * 7919 % 1000}" for k in range(200)]
    whole, shifted = chunks(raw(" ".join(words))), chunks(raw("some new words " + " ".join(words)))
    assert whole[1].sum() == 200 and whole[1].max() <= 8
    assert len(set(whole[2].tolist()) & set(shifted[2].tolist())) >= len(whole[2]) - 4


def test_fingerprints_cover_texts_without_spaces():
    rng, rarity = np.random.default_rng(2), np.arange(BINS)
    letters = lambda: "".join(chr(0x4E00 + k) for k in rng.integers(0, 3000, 2000))
    start, a, b = letters()[:20], letters(), letters()
    one, other, shifted = (digest(raw(text), rarity) for text in (start + a, start + b, "日本" + a))
    assert likeness(one, other) < 0.2 < 0.8 < likeness(one, shifted)
    whole = raw(a)
    places = inner_starts(whole, np.array([0]), np.array([len(whole)]))
    assert np.diff(places, prepend=0, append=len(whole)).max() <= WIDTH // 2
