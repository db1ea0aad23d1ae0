"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library.

The byte-level tokenizer never joins characters across the blank before a
word, so a text is split at blanks and each word's ids come from a memo of the
words met so far. The tokenizer also splits letters from punctuation before it
merges, so words made of both are put together from their parts. Texts with
runs of white space that make the split ambiguous are encoded whole, and so are
those that hold the string of an added token, which has an id of its own.
"""

from __future__ import annotations

import os
import re
import struct
from functools import cache

from pyspark.sql import SparkSession

from tidelog.functions.shipping import ship_by_value

END_ID = 0
MEMO_WORDS = 600_000
# A blank inside or at the end of a run of white space, which belongs to that run.
AMBIGUOUS_BLANK = re.compile(r" (?!\S)(?<=\s )")
# Words made only of letters, plain punctuation and single line feeds, and their parts.
PLAIN_WORD = re.compile(r"(?!\n)(?:[^\W\d_]|[.,!?;:|&$%#*]|\n(?!\n))+")
PLAIN_PART = re.compile(r"[^\W\d_]+|[.,!?;:|&$%#*]+|\n")
# Marks that may end such a word.
PLAIN_ENDS = frozenset(".,!?;:|&$%#*")


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file as a broadcast dictionary, in which each worker keeps
    its tokenizer and the words met so far across tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def _memo(file: str):
    """The tokenizer, the strings of its added tokens, and a dictionary that
    encodes missing words."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(file)
    model, to_symbols = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    packer = cache(lambda size: struct.Struct(f"<{size}I").pack)

    def pack(ids: list[int]) -> bytes:
        return packer(len(ids))(*ids)

    def merged(part: str) -> bytes:
        return pack([token.id for token in model.tokenize(to_symbols(part)[0][0])])

    class Parts(dict):
        """The ids of parts inside a word."""

        def __missing__(self, part: str) -> bytes:
            if len(self) >= MEMO_WORDS // 4:
                self.clear()
            self[part] = ids = merged(part)
            return ids

    class Words(dict):
        """The ids of each word with the blank before it."""

        def __missing__(self, word: str) -> bytes:
            if word.isascii() and word.isalpha():
                ids = pack([token.id for token in model.tokenize("\u0120" + word)])  # the blank's symbol
            elif word.isalpha():
                ids = merged(" " + word)
            elif word[-1:] in PLAIN_ENDS and word[:-1].isalpha():  # most plain words, without a search
                ids = self[word[:-1]] + parts[word[-1]]
            elif PLAIN_WORD.fullmatch(word) and (found := PLAIN_PART.findall(word)) and all(
                    part.isalpha() for part in found if part[0].isalnum()):
                ids = (self[found[0]] if len(found) > 1 else merged(" " + word)) + b"".join(map(parts.__getitem__, found[1:]))
            else:
                ids = pack(tokenizer.encode(" " + word, add_special_tokens=False).ids)
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
            return ids

    parts = Parts()
    return tokenizer, [token.content for token in tokenizer.get_added_tokens_decoder().values()], pack, Words()


def encode_texts(state: dict, texts: list[str | None]) -> list[bytes]:
    """The ids of each text, and the end id, as little-endian 32-bit integers."""
    if "memo" not in state:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        state["memo"] = _memo(state["file"])
    tokenizer, added, pack, words = state["memo"]
    end, out = pack([END_ID]), []
    for text in texts:
        text = text or ""
        whole = AMBIGUOUS_BLANK.search(text) or any(token in text for token in added)
        first, *rest = [text] if whole else text.split(" ")
        ids = pack(tokenizer.encode(first, add_special_tokens=False).ids) if first else b""
        out.append(ids + b"".join(map(words.__getitem__, rest)) + end)
    return out


def encoded_batches(state: dict, texts, chunk_chars: int = 1 << 21):
    """``encode_texts`` over an Arrow column in runs of bounded size."""
    run, chars = [], 0
    for text in texts:
        run.append(text.as_py())
        chars += len(run[-1] or "")
        if chars >= chunk_chars:
            yield from encode_texts(state, run)
            run, chars = [], 0
    yield from encode_texts(state, run)


ship_by_value(__name__)
