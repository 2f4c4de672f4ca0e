"""Byte-pair encoding by an index of pair occurrences, and decoding.

All new words of a batch are encoded together: every pair of neighbouring symbols
is listed under its merge rank, the ranks are applied in ascending order to all
their occurrences at once, and only the lists of affected neighbours change.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlepath.llm.tables import keyed_rows
from candlepath.llm.words import byte_hashes, slices, text_bytes, tidy

#: White space as tokenizer patterns understand it, within a character class.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: An encoder holds the ids of known parts up to about this number.
KNOWN_IDS = 2 << 20
#: Pairs looked up, and parts of texts whose ids are put together, at a time.
GATHER = 1 << 18
#: Bytes of text encoded together; more would save some time and cost memory.
TEXT_BYTES = 1 << 20
#: Bytes that are, or may begin, white space other than a plain space.
_ODD_SPACE = np.isin(np.arange(256), [*range(9, 14), 0xC2, 0xE1, 0xE2, 0xE3])


def _holds(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted array."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones as they are, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts by a tokenizer file with a byte-level BPE model.

    Two kinds of files are understood: those that lower-case text, drop white space
    and mark word ends, and those that keep the text as it is.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.words = spec["normalizer"] is not None
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        short = "'s|'t|'re|'ve|'m|'ll|'d"
        self.pattern = regex.compile(
            rf"{short}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
            if self.words
            else rf"{short}| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
        )
        letters = byte_letters()
        self.bytes_of = {letter: b for b, letter in enumerate(letters)}
        self.inner = np.array([self.ids[x] for x in letters], np.int32)
        self.last = np.array([self.ids[x + self.suffix] for x in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right, self.merged = (np.array(x) for x in zip(*((self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs)))
        self.base = max(self.names) + 1
        keys = self.left * self.base + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(left), np.int32)
        for a in range(0, len(left), GATHER):
            keys = left[a : a + GATHER].astype(np.int64) * self.base + right[a : a + GATHER]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks[a : a + GATHER] = np.where(self.keys[at] == keys, self.order[at], -1)
        return ranks

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the bounds of each piece."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        ends = np.cumsum([len(p) for p in pieces])
        symbols = np.append(self.inner[data], np.int32(-1))
        symbols[ends - 1] = self.last[data[ends - 1]]
        following = np.arange(1, n + 2, dtype=np.int32)
        following[n] = n
        following[ends - 1] = n
        previous = np.arange(-1, n, dtype=np.int32)
        previous[n] = n
        previous[np.append(0, ends[:-1])] = n
        lists: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        seen = np.zeros(n + 1, np.int32)

        def once(places: np.ndarray) -> np.ndarray:
            number = np.arange(len(places), dtype=np.int32)
            seen[places] = number
            return places[seen[places] == number]

        def add(places: np.ndarray) -> None:
            ranks = self._ranks(symbols[places], symbols[following[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank not in lists:
                    lists[rank] = []
                    heapq.heappush(active, rank)
                lists[rank].append(places[a:b])

        add(np.flatnonzero(following[:n] < n))
        while active:
            rank = heapq.heappop(active)
            places = lists.pop(rank)
            places = places[0] if len(places) == 1 else once(np.concatenate(places))
            left, right = self.left[rank], self.right[rank]
            places = places[(symbols[places] == left) & (symbols[following[places]] == right)]
            if left == right and len(places) > 1:  # of overlapping pairs, every other one counts from the left
                places = np.sort(places)
                run = np.append(True, following[places[:-1]] != places[1:])
                first = np.flatnonzero(run)[np.cumsum(run) - 1]
                places = places[(np.arange(len(places)) - first) % 2 == 0]
            if not len(places):
                continue
            gone = following[places]
            symbols[places], symbols[gone] = self.merged[rank], -1
            after = following[gone]
            following[places] = after
            previous[after] = places
            before = previous[places]
            add(once(np.concatenate([before[before < n], places[after < n]])))
        left = np.flatnonzero(symbols[:n] >= 0)
        return symbols[left], np.append(0, np.searchsorted(left, ends))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of parts that can be encoded on their own, and the parts' bounds by text.

        Texts are cut before single spaces between two characters that surely
        aren't white space, since no token spans such a place.
        """
        space = data == 32
        odd = space | _ODD_SPACE[data]
        cut = space.copy()
        cut[:-1] &= ~odd[1:]
        for back, unsafe in ((1, odd), (2, data == 0xC2), (3, (data >= 0xE1) & (data <= 0xE3))):
            cut[back:] &= ~unsafe[:-back]
        cut[:1] = False
        cut[-1:] = False
        begins = offsets[:-1][np.diff(offsets) > 0]
        cut[begins] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in one array, and the number of each part's ids."""
        pieces, owner, fixed = [], [], []
        runs = [(i, i + 1) for i in range(len(parts))] if self.words else self._joined(parts)
        for a, b in runs:
            part = parts[a] if b - a == 1 else "".join(parts[a:b])
            if "<|" in part and self.split_special.search(part):
                for text in self.split_special.split(part):
                    found = [text] if text in self.special else self._pieces(text)
                    fixed += [len(pieces) + k for k in range(len(found)) if text in self.special]
                    pieces += found
                    owner += [a] * len(found)
            elif b - a == 1:
                found = self._pieces(part)
                pieces += found
                owner += [a] * len(found)
            else:
                found = self._pieces(part)
                pieces += found
                # The pieces hold every letter of the text, so their ends tell the parts apart.
                ends = np.cumsum(np.fromiter(map(len, parts[a:b]), np.int64, b - a))
                owner += (a + np.searchsorted(ends, np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))).tolist()
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(len(parts), np.int64)
        special = [self.special[pieces[k]] for k in fixed]
        for k in fixed:
            pieces[k] = "."
        ids, bounds = self.merge([p.encode() for p in pieces])
        ids[bounds[fixed]] = special
        return ids, np.bincount(owner, np.diff(bounds), len(parts)).astype(np.int64)

    def _joined(self, parts: list[str]) -> list[tuple[int, int]]:
        """Runs of parts that can be split as one text, since each begins with a space before a word."""
        alone = [i for i, p in enumerate(parts) if p[:1] != " " or len(p) < 2 or p[1].isspace() or "<|" in p]
        runs, begin = [], 0
        for i in [*alone, len(parts)]:
            if begin < i:
                runs.append((begin, i))
            if i < len(parts):
                runs.append((i, i + 1))
            begin = i + 1
        return runs

    def _pieces(self, text: str) -> list[str]:
        if self.words:
            text = unicodedata.normalize("NFC", text)
            text = text.lower() if text.isascii() else "".join(map(str.lower, text))
        return self.pattern.findall(text)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Encode parts and keep their ids for later texts."""
        ids, lengths = self._encode_parts(parts)
        begins = len(self.known_ids) + np.cumsum(lengths) - lengths
        hashes = np.concatenate([self.known, hashes])
        order = np.argsort(hashes, kind="stable")
        self.known = hashes[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.known_ids = np.concatenate([self.known_ids, ids])

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins = self.lengths = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text's ids.

        A part that occurs again, also in a later call, isn't encoded again; parts are
        told apart by 64-bit hashes.  Once KNOWN_IDS ids are held, they are dropped and
        gathered anew.
        """
        if len(self.known_ids) > KNOWN_IDS:
            self._forget()
        found, first_part, counts, new, parts = [], [0], [np.zeros(1, np.int64)], self.known[:0], []
        for batch in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, bounds = self._cuts(data, offsets)
            hashes = byte_hashes(data, starts, ends)
            found.append(hashes)
            first_part.append(first_part[-1] + len(starts))
            counts.append(np.diff(bounds))
            unseen, at = np.unique(hashes, return_index=True)
            fresh = ~(_holds(self.known, unseen) | _holds(new, unseen))
            at = at[fresh]
            order = np.argsort(np.concatenate([new, unseen[fresh]]), kind="stable")
            text = data.tobytes()
            parts += [text[x:y].decode() for x, y in zip(starts[at].tolist(), ends[at].tolist())]
            new = np.concatenate([new, unseen[fresh]])[order]
            parts = [parts[i] for i in order.tolist()]
        if parts:
            self._learn(new, parts)
        bounds = np.cumsum(np.concatenate(counts))
        ends = np.zeros(bounds[-1] + 1, np.int64)
        pieces = [np.zeros(0, np.int32)]
        for hashes, start in zip(found, first_part):
            for a in range(0, len(hashes), GATHER):
                which = np.searchsorted(self.known, hashes[a : a + GATHER])
                lengths = self.lengths[which]
                stops = np.cumsum(lengths)
                ends[start + a + 1 : start + a + 1 + len(which)] = stops + ends[start + a]
                pieces.append(self.known_ids[np.repeat(self.begins[which] - stops + lengths, lengths) + np.arange(stops[-1])])
        return np.concatenate(pieces), ends[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens with a space between them where the file marks word ends; otherwise the text itself."""
        tokens = map(self.names.__getitem__, ids.tolist())
        if self.words:
            return " ".join(tokens)
        return b"".join(t.encode() if t in self.special else bytes(map(self.bytes_of.__getitem__, t)) for t in tokens).decode(errors="replace")


def _round_trip(path: str):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, bounds = encoder.encode(batch.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            decoded = [encoder.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), tokens, pa.array(decoded, pa.string())], names=["row", "text", "ids", "decoded"])

    return run


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a tokenizer file, and decode the ids again.

    ``tokenizer`` is the path of the file on every executor.  Returns ``row`` (a
    struct of the other columns of ``docs``), ``text``, ``ids`` and ``decoded``.
    NULL counts as an empty text, which has no ids.
    """
    rows = keyed_rows(docs, id_col, text_col).select("row", "text")
    return rows.mapInArrow(_round_trip(tokenizer), f"row {rows.schema['row'].dataType.simpleString()}, text string, ids array<int>, decoded string")
