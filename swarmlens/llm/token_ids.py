"""Token ids of whole texts, encoded once per distinct word in each task.

The vocabularies in use split text at white space, then letters from
punctuation, and ignore case, so a text's ids are its words' ids in order.
Texts repeat their words a lot: each task keeps the ids of words it has met,
and the tokenizers library encodes only new ones. `check` refuses a tokenizer
for which that would not give the ids of the whole text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array

from pyspark.sql import SparkSession

#: Words whose ids a task remembers; about 150 bytes each. Later words are encoded when they occur.
REMEMBERED_WORDS = 1_000_000

# Punctuation that stands apart from the letters before it.
_MARKS = b".,;:!?\"#$%&()*+-/<=>@[\\]^`{|}~"
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE = "One two'll  THREE,four Five. six!? seven;\n\n5 67\t#ab <x> é́té Été, \r\nend. a\"b\" c# d$ e% f& (g) h* i+ j- k/ l= m@ [n] o\\ p^ q` {r} s| t~ u.*)"


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizers JSON model."""

    def __init__(self, model: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._any = Tokenizer.from_str(model)
        # Words of a-z alone pass the text preparation unchanged; without it they encode faster.
        self._letters = Tokenizer.from_str(json.dumps(json.loads(model) | {"normalizer": None, "pre_tokenizer": None}))
        self._latin = self._without_splitting(json.loads(model))
        self._remembered = remembered
        self._ids: dict[bytes, bytes] = {b"": b""}

    def _without_splitting(self, model: dict):
        """A faster tokenizer for single lower-case words with accents, if it gives them the same ids."""
        steps = (model.get("pre_tokenizer") or {}).get("pretokenizers", [])
        kept = {"type": "Sequence", "pretokenizers": [s for s in steps if s["type"] != "Split"]}
        fast = type(self._any).from_str(json.dumps(model | {"normalizer": None, "pre_tokenizer": kept}))
        letters = [c for c in map(chr, range(0xC0, 0x100)) if _LATIN.fullmatch(c)]
        ids = lambda encoder, word: encoder.encode(word, add_special_tokens=False).ids
        same = all(ids(fast, f"a{c.lower()}b") == ids(self._any, f"a{c}b") for c in letters)
        return fast if same else self._any

    def check(self) -> None:
        """Raise ValueError if the words' ids are not the ids of the text they make up."""
        whole = self._any.encode(_PROBE, add_special_tokens=False).ids
        if _packed(whole) != self.encode(_PROBE):
            raise ValueError("this tokenizer does not split text at white space and punctuation first")

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; null text has none."""
        words = (text or "").encode("utf-8").split()
        ids = list(map(self._ids.get, words))
        if None in ids:
            new = self._encode_new({w for w, known in zip(words, ids, strict=True) if known is None})
            ids = [new[w] if known is None else known for w, known in zip(words, ids, strict=True)]
            if len(self._ids) < self._remembered:
                self._ids.update(new)
        return b"".join(ids)

    def _encode_new(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each word, and of the bare lower-case words among them."""
        parts, other = {}, []
        for word in words:
            bare = word.rstrip(_MARKS)
            if bare.isalpha():
                parts[word] = bare.lower(), word[len(bare) :]
            elif not bare.isascii() and _LATIN.fullmatch(text := bare.decode("utf-8")):
                parts[word] = text.lower().encode("utf-8"), word[len(bare) :]
            else:
                other.append(word)
        bare = [w for w in {b for b, _ in parts.values()} if w not in self._ids]
        other += {m for _, m in parts.values() if m not in self._ids}
        found = {}
        plain, accented = [w for w in bare if w.isascii()], [w for w in bare if not w.isascii()]
        for encoder, some in ((self._letters, plain), (self._latin, accented), (self._any, other)):
            encoded = encoder.encode_batch_fast([w.decode("utf-8") for w in some], add_special_tokens=False)
            found.update(zip(some, [_packed(e.ids) for e in encoded], strict=True))
        get = lambda w: found[w] if w in found else self._ids[w]
        return found | {word: get(b) + get(marks) for word, (b, marks) in parts.items()}


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def shared_model(spark: SparkSession, path: str):
    """The tokenizer file at `path`, read once here and sent to every executor (a few MB)."""
    with open(path, encoding="utf-8") as file:
        model = file.read()
    WordEncoder(model).check()
    return spark.sparkContext.broadcast(model)


_encoders: dict[tuple[int, int], WordEncoder] = {}


def encoder_of(shared, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """This Python worker's encoder for a shared model; tasks that follow reuse its memory."""
    if shared.value is None:
        raise ValueError("no tokenizer model was shared")
    key = hash(shared.value), remembered
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(shared.value, remembered)
    return _encoders[key]
