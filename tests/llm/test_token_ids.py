"""Remembered token ids equal those of whole texts, and new words are encoded together."""

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from ratelens.llm.token_ids import RememberedIds, read_file, shared_tokenizer, tokenizer_path

# Made up for the test, with white space, control characters and marker strings in odd places.
TEXTS = [
    "", " ", "one", " one two", "one two one three", "it's one's two'll", "two  spaces and  more", "line\nline two\n\nthree four\n",
    "tab\tone \ttwo", "end space ", "Ġ Ġone ĠĠ two", "a b c　d e", "x\x1cy \x1cz \x1c w", "12 3456 7,8 .9 ... !",
    "<|endoftext|> one <|endoftext|>two", "été naïve 漢字 \U0001f600 \U0001f600\U0001f600 é ́", "w" * 100 + " " + "v" * 100 + " w",
]


def test_remembered_ids_equal_those_of_whole_texts():
    definition = read_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    memory = shared_tokenizer(definition)
    for text in TEXTS * 2:
        assert memory.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_vocabularies_without_spaces_give_the_same_ids():
    tokenizer = Tokenizer(models.WordLevel({"good": 0, "food": 1, "?": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    memory = shared_tokenizer(tokenizer.to_str().encode())
    assert np.frombuffer(memory.encode("good food bad good"), "<u4").tolist() == [0, 1, 2, 0]


def test_new_words_of_a_text_are_encoded_together():
    calls = []

    def encode_words(words):
        calls.append(sorted(words))
        return [b" " + w.encode() for w in words]

    memory = RememberedIds(lambda texts: [t.encode() for t in texts], encode_words=encode_words)
    assert memory.encode("a b c b") == b"a b c b"
    assert memory.encode("a c d") == b"a c d"
    assert calls == [["b", "c"], ["d"]]
