"""BPE encoding by a trie over distinct words, and decoding, for word-end vocabularies.

The encoding of a word's prefix ends in exactly one token, and removing that
token leaves the encoding of a shorter prefix. So one state per trie node, the
last token of its prefix, is enough to encode every word below it, and words
that share a prefix share its work. Whether a token may follow another depends
only on the merges that could cross their border.

The encoder reads the definition file of a tokenizer whose normalizer is NFC,
white space to one space and lower case, and whose words end in a marked token.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Characters that str.split takes for white space and regular expressions don't.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"\s+")
#: Memory that a process spends on words it knows: twice the first, with what each word takes beside its letters and ids.
_CACHED_BYTES = 64_000_000
_ENTRY_BYTES = 230
#: Pairs of tokens, of about 200 bytes each, that a process knows to fit or not.
_CACHED_PAIRS = 200_000
_BATCH_CHARS = 2_000_000
_USUAL_LENGTH = 3


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class WordEncoder:
    """Encodes whole texts to token ids; a text's ids are little-endian unsigned 32-bit bytes.

    Subclasses say how distinct words are encoded. Words met lately stay known.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._symbols = dict(enumerate(_byte_symbols()))
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of distinct words, which are written in byte symbols."""
        raise NotImplementedError

    def _normalize(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # A capital sigma becomes the same letter wherever it stands.
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def _spell(self, word: str) -> str:
        """A word in byte symbols."""
        if word.isascii() and word.isprintable():  # these characters stand for themselves
            return word
        return word.encode().decode("latin-1").translate(self._symbols)

    def _size(self, chunks: set[str]) -> int:
        """About the bytes that knowing ``chunks`` takes: letters, and at most an id for each."""
        return len(chunks) * _ENTRY_BYTES + 5 * sum(map(len, chunks))

    def _add(self, chunks: set[str]) -> None:
        """Make all ``chunks`` known."""
        self._held += self._size(chunks)
        known, older = self._cache, self._older
        single, split = [], {}
        for chunk in chunks:
            ids = older.get(chunk)
            if ids is not None:
                known[chunk] = ids
            elif chunk.isalpha():
                single.append(chunk)
            elif chunk[-1] in ".,;:!?" and chunk[:-1].isalpha():  # most of the others
                split[chunk] = (chunk[:-1], chunk[-1])
            else:
                split[chunk] = self._words.findall(chunk)
        # A word is a chunk too, so that one also met with a comma is encoded just once.
        spelled = {self._spell(w): w for words in (single, *split.values()) for w in words if w not in known}
        for word, ids in self.encode_words(spelled).items():
            known[spelled[word]] = ids
        for chunk, words in split.items():
            if len(words) != 1 or words[0] != chunk:
                known[chunk] = b"".join([known[w] for w in words])

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts in which no added token is spelled out."""
        texts = [self._normalize(t) for t in texts]
        chunks = [_SPACE.split(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        every = set().union(*chunks)
        new = every.difference(self._cache)
        if self._held + self._size(new) > _CACHED_BYTES:  # what was not met lately is forgotten
            self._older, self._cache, self._held, new = self._cache, {}, 0, every
        self._add(new)
        ids = self._cache.__getitem__
        return [b"".join(map(ids, own)) for own in chunks]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order; texts are taken a few megabytes at a time."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= _BATCH_CHARS:
                yield from self._encode(part)
                part, size = [], 0
        yield from self._encode(part)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if self._added is None or not any(t in text for text in texts for t in self.added):
            yield from self._plain(texts)
            return
        for text in texts:
            parts = self._added.split(text)
            plain = iter(self._plain(parts[::2]))
            yield b"".join(self.added[p].to_bytes(4, "little") if k % 2 else next(plain) for k, p in enumerate(parts))


class LibraryEncoder(WordEncoder):
    """Leaves distinct words to the BPE model of the tokenizers library."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._model = Tokenizer.from_str(definition).model

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        tokenize = self._model.tokenize
        return {w: array("I", [t.id for t in tokenize(w)]).tobytes() for w in words}


class TrieEncoder(WordEncoder):
    """Encodes distinct words by a walk over their trie."""

    def __init__(self, definition: str):
        super().__init__(definition)
        model = json.loads(definition)["model"]
        self.end = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self._bytes = {i: i.to_bytes(4, "little") for i in vocab.values()}
        self._merge: dict[tuple[int, int], int] = {}
        self._right: dict[int, list[tuple[int, int]]] = {}
        self._left: dict[int, list[tuple[int, int]]] = {}
        self._inner: dict[str, int] = {}
        self._last: dict[str, int] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._learn(vocab, model["merges"])
        # Just one token fits, so lengths are tried from the most usual on.
        lengths = {len(t) for t in [*self._inner, *self._last]}
        self._lengths = sorted(lengths, key=lambda n: (abs(n - _USUAL_LENGTH), n))

    def _learn(self, vocab: dict[str, int], merges: list) -> None:
        """Spines of every token: what stands at its border, and the rank of the merge that takes it in."""
        never = len(merges)
        made = {}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        for rank, (a, b) in enumerate(pairs):
            self._merge[vocab[a], vocab[b]] = rank
            made[vocab[a + b]] = (vocab[a], vocab[b], rank)
        reachable = {}
        for text, i in sorted(vocab.items(), key=lambda x: made.get(x[1], (0, 0, -1))[2]):
            if i in made:
                a, b, rank = made[i]
                self._right[i] = [(i, never), (b, rank), *self._right[b][1:]]
                self._left[i] = [(i, never), (a, rank), *self._left[a][1:]]
                reachable[i] = reachable[a] and reachable[b] and not self._crossed(a, b, rank)
            else:
                self._right[i] = self._left[i] = [(i, never)]
                reachable[i] = True
            if reachable[i]:
                ends = text.endswith(self.end) and text != self.end
                (self._last if ends else self._inner)[text.removesuffix(self.end) if ends else text] = i

    def _crossed(self, a: int, b: int, before: int) -> bool:
        """Whether a merge of a lower rank than ``before`` joins parts of ``a`` and ``b`` across their border."""
        merge = self._merge
        for x, up in self._right[a]:
            for y, over in self._left[b]:
                rank = merge.get((x, y))
                # Of equal merges the leftmost goes first.
                if rank is not None and rank < before and rank < up and rank <= over:
                    return True
        return False

    def _may_follow(self, a: int, b: int) -> bool:
        known = self._follows.get((a, b))
        if known is None:
            if len(self._follows) >= _CACHED_PAIRS:
                self._follows.clear()
            known = self._follows[a, b] = not self._crossed(a, b, len(self._merge))
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, written in byte symbols, by one depth-first walk over their trie."""
        root: dict = {}
        for word in words:
            node = root
            for symbol in word:
                below = node.get(symbol)
                if below is None:
                    below = node[symbol] = {}
                node = below
            node[""] = word
        found: dict[str, bytes] = {}
        last, ids = [-1], [b""]
        path = ""
        stack = [(1, s, n) for s, n in root.items()]
        follows = self._follows.get
        while stack:
            depth, symbol, node = stack.pop()
            path = path[:depth - 1] + symbol
            del last[depth:], ids[depth:]
            for table, wanted in ((self._last, "" in node), (self._inner, len(node) > ("" in node))):
                if not wanted:
                    continue
                for length in self._lengths:
                    start = depth - length
                    if start < 0 or (token := table.get(path[start:])) is None:
                        continue
                    if start:
                        before = last[start]
                        fits = follows((before, token))
                        if not (self._may_follow(before, token) if fits is None else fits):
                            continue
                    if table is self._last:
                        found[node[""]] = ids[start] + self._bytes[token]
                    else:
                        last.append(token)
                        ids.append(ids[start] + self._bytes[token])
                    break
            for s, below in node.items():
                if s:
                    stack.append((depth + 1, s, below))
        return found


@lru_cache(maxsize=2)
def trie_encoder(definition: str) -> TrieEncoder:
    """One encoder for each definition and Python process, so that its words stay known between tasks."""
    return TrieEncoder(definition)


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


@lru_cache(maxsize=2)
def token_spellings(definition: str) -> dict[int, str]:
    """Every token's own text by its id, added tokens included."""
    spec = json.loads(definition)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
