"""A streaming byte-level BPE encoder and decoder whose memory use is independent of text length.

The encoder accepts text in chunks of any size and emits each token as soon as no further input can
change it. The decoder accepts ids and emits each character as soon as its bytes are complete. Ids
are packed as little-endian unsigned 32-bit integers.
"""

import codecs
import heapq
import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from martwright.llm.support.arrays import flat_bytes
from martwright.llm.tokens.merges import MergeTable
from martwright.llm.tokens.vocabulary import Vocabulary, compute_lookahead_bytes

# Number of characters (encoding) or ids (decoding) fed at a time when processing a whole text.
WINDOW_SIZE = 2**14
# Uncached pieces from this many windows are merged in one batch.
WINDOWS_AT_ONCE = 128
# Longer pieces are emitted incrementally. The tokens of shorter ones are cached.
LONG_PIECE_THRESHOLD = 64
REMEMBERED_PIECES = 170_000

# More input can change pre-tokenization only in the last piece and the last two characters: "'l"
# is two pieces, but "'ll" is one. Two characters also identify the character class of a run.
_LOOKAHEAD_CHARS = 2
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class Transducer:
    """State shared by a vocabulary's encoders and decoders. Only the vocabulary is pickled."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.token_bytes = vocabulary.token_bytes
        self.lookahead = compute_lookahead_bytes(vocabulary.merges, self.token_bytes)
        self.special_ids = vocabulary.special_ids
        sorted_specials = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, sorted_specials)) or "(?!)")
        self.special_length = max(map(len, sorted_specials), default=1)
        # Out-of-vocabulary ids decode to the last entry, which is empty.
        self.spellings = pa.array([*self.token_bytes, b""])
        self.known = _PieceCache(self)
        self._patterns = re.compile(vocabulary.basic_pieces), re.compile(
            vocabulary.pieces
        )
        self._byte_ids = {
            b[0]: token for token, b in enumerate(self.token_bytes) if len(b) == 1
        }
        self._merges = vocabulary.merges
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._table = MergeTable(self._merges, self._byte_ids)

    def __reduce__(self) -> tuple:
        return type(self), (self._vocabulary,)

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed ids of each text, using a separate encoder per text."""

        def encode_windows() -> Iterator[tuple[int, list[bytes]]]:
            for row, text in enumerate(texts):
                encoder = Encoder(self)
                starts = range(0, len(text), WINDOW_SIZE)
                for start in starts:
                    yield row, encoder.advance(
                        text[start : start + WINDOW_SIZE], start == starts[-1]
                    )

        outputs = [[] for _ in texts]
        windows = encode_windows()
        while batch := list(islice(windows, WINDOWS_AT_ONCE)):
            self.known.fill_blanks()
            for row, chunks in batch:
                outputs[row].append(b"".join(chunks))
        return [b"".join(chunks) for chunks in outputs]

    def decode(self, packed: bytes) -> str:
        decoder = Decoder(self)
        starts = range(0, len(packed), 4 * WINDOW_SIZE)
        return "".join(
            decoder.feed(packed[i : i + 4 * WINDOW_SIZE], i == starts[-1])
            for i in starts
        )

    def split(self, text: str) -> list[str]:
        return self._patterns[
            not text.isascii() and bool(_NON_BMP_PATTERN.search(text))
        ].findall(text)

    def merge_all(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the packed ids of each piece. Short pieces are merged in one batch."""
        short_results = iter(
            self._table.apply(
                [data for data in pieces if len(data) <= LONG_PIECE_THRESHOLD]
            )
        )
        return [
            (
                next(short_results)
                if len(data) <= LONG_PIECE_THRESHOLD
                else _pack_ids(self.merge(data))
            )
            for data in pieces
        ]

    def merge(self, data: bytes) -> list[int]:
        """Tokenize one piece by applying BPE merges in rank order, leftmost first on ties."""
        get_rank, merges = self._ranks.get, self._merges
        # Tokens stay at the index of their first byte. The final None is a sentinel for both ends.
        tokens = [*map(self._byte_ids.__getitem__, data), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(data)))
        ranks = enumerate(map(get_rank, pairwise(tokens)))
        heap = sorted([(rank, pos) for pos, rank in ranks if rank is not None])
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, result = merges[rank]
            if tokens[pos] != left or tokens[right_pos := next_pos[pos]] != right:
                continue
            tokens[pos], tokens[right_pos] = result, None
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := get_rank((tokens[prev_pos[pos]], result))) is not None:
                heapq.heappush(heap, (rank, prev_pos[pos]))
            if (rank := get_rank((result, tokens[successor]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


class Encoder:
    """Streaming text-to-id encoder. Its only state between calls is three bounded buffers."""

    def __init__(self, transducer: Transducer):
        self._shared = transducer
        self._maybe_special = ""
        self._open_piece = ""
        self._unstable = b""

    @property
    def held_bytes(self) -> int:
        return len((self._maybe_special + self._open_piece).encode()) + len(
            self._unstable
        )

    def feed(self, text: str, final: bool = False) -> bytes:
        """Consume `text` and return the ids that are now stable. If `final`, flush the rest."""
        chunks = self.advance(text, final)
        self._shared.known.fill_blanks()
        return b"".join(chunks)

    def advance(self, text: str, final: bool) -> list[bytes]:
        """Like `feed`, but return chunks of ids with empty placeholders for uncached pieces."""
        text = self._maybe_special + text
        chunks = []
        consumed = 0
        safe_end = (
            len(text) if final else max(0, len(text) - self._shared.special_length + 1)
        )
        for special_match in self._shared.specials.finditer(text):
            if special_match.start() >= safe_end:
                break
            chunks += self._feed_plain(
                text[consumed : special_match.start()], final=True
            )
            chunks.append(_pack_ids([self._shared.special_ids[special_match[0]]]))
            consumed = special_match.end()
        safe_end = max(safe_end, consumed)
        chunks += self._feed_plain(text[consumed:safe_end], final)
        self._maybe_special = text[safe_end:]
        return chunks

    def _feed_plain(self, text: str, final: bool) -> list[bytes]:
        pieces = self._shared.split(self._open_piece + text)
        self._open_piece = pieces.pop() if pieces and not final else ""
        if (
            pieces
            and not final
            and len(pieces[-1] + self._open_piece) <= _LOOKAHEAD_CHARS
        ):
            self._open_piece = pieces.pop() + self._open_piece
        chunks = []
        if pieces and self._unstable:
            chunks.append(
                _pack_ids(self._shared.merge(self._unstable + pieces.pop(0).encode()))
            )
            self._unstable = b""
        chunks += map(self._shared.known.__getitem__, pieces)
        if len(self._open_piece) > LONG_PIECE_THRESHOLD:
            chunks.append(self._stable_tokens())
        return chunks

    def _stable_tokens(self) -> bytes:
        """Emit the tokens of a long, incomplete piece that are followed by a full lookahead."""
        data = self._unstable + self._open_piece[:-_LOOKAHEAD_CHARS].encode()
        self._unstable, self._open_piece = data, self._open_piece[-_LOOKAHEAD_CHARS:]
        # Buffering twice the lookahead keeps the amortized cost per byte constant.
        if len(data) <= 2 * self._shared.lookahead:
            return b""
        tokens = self._shared.merge(data)
        retained_bytes = 0
        while retained_bytes < self._shared.lookahead:
            retained_bytes += len(self._shared.token_bytes[tokens.pop()])
        self._unstable = data[len(data) - retained_bytes :]
        return _pack_ids(tokens)


class Decoder:
    """Streaming id-to-text decoder. Buffers at most three bytes of a partial UTF-8 character."""

    def __init__(self, transducer: Transducer):
        self._spellings = transducer.spellings
        self._incomplete = b""

    def feed(self, packed: bytes, final: bool = False) -> str:
        """Return the characters completed by these ids, replacing invalid UTF-8 with U+FFFD."""
        ids = np.minimum(np.frombuffer(packed, "<u4"), len(self._spellings) - 1)
        data = self._incomplete + flat_bytes(self._spellings.take(ids))[0].tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._incomplete = data[consumed:]
        return text


class _PieceCache(dict):
    """Cache of packed ids by piece. A miss returns a placeholder that `fill_blanks` fills in place.

    When full, it evicts the newer half: frequent pieces appear early, so they are in the older one.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._merge_all = transducer.merge_all
        self._blanks: dict[str, bytearray] = defaultdict(bytearray)

    def __missing__(self, piece: str) -> bytearray:
        return self._blanks[piece]

    def fill_blanks(self) -> None:
        pending, self._blanks = self._blanks, defaultdict(bytearray)
        merged = self._merge_all(list(map(str.encode, pending))) if pending else []
        for (piece, placeholder), packed in zip(pending.items(), merged, strict=True):
            placeholder += packed
            if len(self) >= REMEMBERED_PIECES:
                oldest_entries = dict(islice(self.items(), REMEMBERED_PIECES // 2))
                self.clear()
                self.update(oldest_entries)
            if len(piece) <= LONG_PIECE_THRESHOLD:
                self[piece] = packed


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
