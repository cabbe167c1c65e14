"""Split whole texts into the pre-tokens of a public BPE vocabulary, and encode them with a per-worker cache."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

from farebox.llm.shared import kept_by_worker

# The split pattern that byte-level BPE vocabularies use when their file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

BLOCK_CHARS = 1 << 20
CACHED_PRETOKENS = 1_000_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PreTokenizer:
    """Yields the pre-tokens of a text as the vocabulary's own library splits them.

    Special strings inside a text are kept whole, as the library does by default.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        if config["model"]["type"] != "BPE":
            raise ValueError("only BPE vocabularies are supported")
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        steps = config["normalizer"]["normalizers"] if config["normalizer"] else []
        self._nfc = any(s["type"] == "NFC" for s in steps)
        self._lower = any(s["type"] == "Lowercase" for s in steps)
        pre = config["pre_tokenizer"]
        split = [p for p in pre.get("pretokenizers", []) if p["type"] == "Split"]
        pattern = split[0]["pattern"]["Regex"] if split else BYTE_LEVEL_PATTERN
        self._find = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self._alphabet = byte_alphabet()

    def _normal(self, text: str) -> str:
        if self._nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # str.lower() maps a capital sigma by its context; the vocabularies map it alone.
        return text.replace("Σ", "σ").lower() if self._lower else text

    def parts(self, text: str) -> Iterator[tuple[list[str], int | None]]:
        """Pre-tokens of each stretch of text, with the id of the special token that follows it (None: none)."""
        for block in blocks(text):
            at = 0
            for m in self._special.finditer(block) if "<" in block else ():
                yield self._find(self._normal(block[at:m.start()])), self.special[m.group()]
                at = m.end()
            yield self._find(self._normal(block[at:] if at else block)), None

    def symbols(self, pretoken: str) -> str:
        """The pre-token's UTF-8 bytes in the vocabulary's alphabet."""
        return pretoken.encode().decode("latin-1").translate(self._alphabet)


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a very long text before single spaces between words, where no pre-token can span the cut."""
    at, gap = 0, regex.compile(r"(?<=\w) (?=\w)")
    while len(text) - at > size:
        cut = gap.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


class _Ids(dict):
    """Token ids of pre-tokens as little-endian 32-bit integers, filled on first use."""

    def __init__(self, model, symbols):
        self._model, self._symbols = model, symbols

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= CACHED_PRETOKENS:
            self.clear()
        ids = b"".join(t.id.to_bytes(4, "little") for t in self._model.tokenize(self._symbols(pretoken)))
        self[pretoken] = ids
        return ids


class Encoder:
    """Encodes whole texts; each distinct pre-token goes through the library once per worker."""

    def __init__(self, spec: str):
        tokenizer = Tokenizer.from_str(spec)
        self.size = tokenizer.get_vocab_size()
        self._split = PreTokenizer(spec)
        self._ids = _Ids(tokenizer.model, self._split.symbols)

    def encode(self, text: str | None) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        out = []
        for pretokens, special in self._split.parts(text or ""):
            out.extend(map(self._ids.__getitem__, pretokens))
            if special is not None:
                out.append(special.to_bytes(4, "little"))
        return b"".join(out)


@kept_by_worker(maxsize=4)
def encoder(spec: str) -> Encoder:
    """The worker's encoder for a vocabulary file's content."""
    return Encoder(spec)
