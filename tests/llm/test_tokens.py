"""Token ids of whole texts against those of the tokenizer itself."""

import random

import numpy as np
from hypothesis import given, settings, strategies as st

from tidemark.llm import jobs, tokens

PIECES = ["PARTİSİ.", "İ,", "don't", "it's.", "'S", "éÉ!", "Œuvre;", "ſoft.", "ŉ.", "ªº", "straße", "ΟΔΟΣ.", "क़.", "é.", "a̸.", ".̸",
          "<|endoftext|>", "<|ENDOFTEXT|>.", "x<|startoftext|>", "1,000.5", "a1b2", "&&&", "word&&&'s", "日本語。", " ", "\t", "\r\n", "µ.", "÷x", "K."]
TEXT = st.lists(st.one_of(st.sampled_from(PIECES), st.sampled_from([" ", "\n", ""]), st.text(max_size=4)), max_size=12).map("".join)


def plain(texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(jobs.tokenizer_path())
    return [whole.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), max_size=6))
def test_ids_equal_the_tokenizers_own(texts):
    encode = tokens.tokenizer(jobs.tokenizer_path())
    expected = plain(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.ids(texts)] == expected
    assert encode.counts(texts).tolist() == list(map(len, expected))


def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(tokens, "_ROOM", 20)
    monkeypatch.setattr(tokens, "_STEP_CHARS", 100)
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) + rng.choice(["", ".", "é"]) for _ in range(40)) for _ in range(60)]
    encode = tokens.PartTokenizer(jobs.tokenizer_path())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.ids(texts)] == plain(texts)
    assert len(encode.known) < 200
