"""Token ids of whole texts, with the ids of recurring words remembered.

Byte-level tokenizers split a text by a pattern and encode every piece for
itself, and no piece reaches over a single space between two visible
characters. A text can therefore be cut at those spaces, and a word that has
been seen before costs one dictionary lookup. Ids are kept as little-endian
unsigned 32-bit integers, ready to be joined, counted, cut and hashed.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np

INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
LONGEST_REMEMBERED = 64
# How byte-level vocabularies write a space.
SPACE = "\u0120"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    """A tokenizer file's content, read where the job starts and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


class RememberedIds:
    """Encodes texts through ``encode_new``, which turns a list of strings into a list of id bytes.

    ``encode_words`` does so for words without spaces that each follow a space, where that can be
    done faster for many at once. At most ``room`` words are remembered; then the memory starts anew.
    """

    def __init__(
        self,
        encode_new: Callable[[list[str]], list[bytes]],
        room: int = 500_000,
        encode_words: Callable[[list[str]], list[bytes]] | None = None,
    ):
        self.encode_new = encode_new
        self.encode_words = encode_words or (lambda words: encode_new([" " + w for w in words]))
        self.room = room
        self.after_space: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        words = text.split(" ")
        first = words[0]
        if not first or first[-1].isspace():
            return self._encode_spaced(text)
        known = self.after_space
        ids = list(map(known.get, words))
        ids[0] = self.encode_new([first])[0]
        if None in ids:
            missing = list({w for w, found in zip(words, ids) if found is None})
            # A space beside other white space belongs to a longer run.
            if any(not w or w[0].isspace() or w[-1].isspace() for w in missing):
                return self._encode_spaced(text)
            new = dict(zip(missing, self.encode_words(missing)))
            ids = [new[w] if found is None else found for w, found in zip(words, ids)]
            self._remember(new)
        return b"".join(ids)

    def _encode_spaced(self, text: str) -> bytes:
        pieces = INNER_SPACE.split(text)
        words = [pieces[0], *(" " + p for p in pieces[1:])]
        known = self.after_space
        missing = list({w for w in words[1:] if w[1:] not in known} | {words[0]})
        new = dict(zip(missing, self.encode_new(missing)))
        return b"".join([new[words[0]], *(new[w] if w in new else known[w[1:]] for w in words[1:])])

    def _remember(self, new: dict[str, bytes]) -> None:
        if len(self.after_space) + len(new) > self.room:
            self.after_space.clear()
        self.after_space.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST_REMEMBERED)


@functools.lru_cache(maxsize=1)
def shared_tokenizer(definition: bytes) -> RememberedIds:
    """Remembered ids of a ``tokenizers`` definition, one for all tasks of a Python worker.

    No special tokens are added, and their strings in a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
    tokenizer.encode_special_tokens = True

    def encode_new(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    vocabulary = tokenizer.get_vocab()
    opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
    opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """Encode the words as one text, which is cut again where a token begins with a space."""
        [found] = tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        starts = np.flatnonzero(opens_word[ids])
        if len(starts) != len(words):  # a vocabulary that writes spaces in another way
            return encode_new([" " + w for w in words])
        joined, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    return RememberedIds(encode_new, encode_words=encode_words)
