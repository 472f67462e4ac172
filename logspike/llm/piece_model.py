"""A SentencePiece model that tracks the source byte offsets of each piece.

The model file contains a character map compiled into a double-array trie. Normalisation repeatedly
replaces the longest matching prefix of the remaining text, and this implementation also records
the source offset of every output byte. The sentencepiece library tokenises the normalised text,
and the recorded offsets map piece boundaries back to the source.
"""

import re
from collections.abc import Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor

_SPACE = ord(" ")
_SPACE_MARK = "▁".encode()

# Protobuf field numbers in the model file, and the enum value for user-defined pieces.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _DUMMY_SPACE, _TRIM_SPACES, _MARK_SPACES = 2, 3, 4, 5

# Appending this to a model file clears its character map and disables its three whitespace rules.
_NO_NORMALIZER = bytes.fromhex("1a08 1200 1800 2000 2800")


class CharacterMap:
    """A compiled character map. ``user_symbols`` take precedence and are left unchanged."""

    def __init__(self, compiled: bytes, user_symbols: list[bytes]) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._trie = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._replacements = compiled[trie_end:]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._verbatim = (
            re.compile(b"(?=(%b))" % symbol_pattern) if user_symbols else None
        )

    def apply(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mapped bytes, and each consumed prefix's source offset and output length."""
        data = np.frombuffer(source, np.uint8)
        is_start = (data & 0xC0) != 0x80
        char_starts = np.flatnonzero(is_start)
        output_lengths = np.zeros(len(data), np.int32)
        output_lengths[char_starts] = np.diff(char_starts, append=len(data))
        parts, cursor = [], 0
        for start, (end, replacement) in sorted(
            self._longest_matches(source, char_starts).items()
        ):
            if start >= cursor:
                parts += [source[cursor:start], replacement]
                output_lengths[start], is_start[start + 1 : end], cursor = (
                    len(replacement),
                    False,
                    end,
                )
        starts = np.flatnonzero(is_start).astype(np.int32)
        return (
            np.frombuffer(b"".join([*parts, source[cursor:]]), np.uint8),
            starts,
            output_lengths[starts],
        )

    def _longest_matches(
        self, source: bytes, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each matching start offset to the end offset and replacement of its longest match."""
        matches = dict(self._walk(source, starts)) if len(self._trie) else {}
        if self._verbatim:
            symbol_matches = self._verbatim.finditer(source)
            matches |= {
                match.start(): (match.end(1), match[1]) for match in symbol_matches
            }
        return matches

    def _walk(
        self, source: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Traverse the trie from all start offsets at once, yielding the shortest matches first."""
        # The 0xFF sentinel ends every traversal: it is invalid in UTF-8, so no key contains it.
        data = np.frombuffer(source + b"\xff", np.uint8)
        trie = self._trie
        nodes = np.full(len(starts), _child_offset(trie[0]))
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = (trie[nodes] & 0x800000FF) == labels
            starts = starts[has_transition]
            units = trie[nodes[has_transition]]
            nodes = nodes[has_transition] ^ _child_offset(units)
            has_leaf = (units & 0x100) != 0
            replacement_offsets = trie[nodes[has_leaf]] & 0x7FFFFFFF
            for start, offset in zip(
                starts[has_leaf].tolist(), replacement_offsets.tolist()
            ):
                end = self._replacements.index(0, offset)
                yield start, (start + depth, self._replacements[offset:end])


class PieceModel:
    """A SentencePiece model loaded from the bytes of a ``.model`` file."""

    def __init__(self, model_proto: bytes) -> None:
        fields = list(_iter_protobuf_fields(model_proto))

        def merge_submessages(field_number: int) -> dict:
            return dict(
                _iter_protobuf_fields(
                    b"".join(value for field, value in fields if field == field_number)
                )
            )

        pieces = [
            dict(_iter_protobuf_fields(value))
            for field, value in fields
            if field == _PIECES
        ]
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        normalizer_spec = merge_submessages(_NORMALIZER)
        self._map = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), user_symbols)
        self._trim = normalizer_spec.get(_TRIM_SPACES, True)
        self._space = _SPACE_MARK if normalizer_spec.get(_MARK_SPACES, True) else b" "
        dummy_space = self._space if normalizer_spec.get(_DUMMY_SPACE, True) else b""
        as_suffix = merge_submessages(_TRAINER).get(_SPACE_AS_SUFFIX, False)
        self._prefix, self._suffix = (
            (b"", dummy_space) if as_suffix else (dummy_space, b"")
        )

        self._cutter = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALIZER)
        self._widths = np.array([len(piece[_PIECE_TEXT]) for piece in pieces])
        self._widths[self._cutter.is_byte(list(range(len(pieces))))] = 1

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8. Also return each output byte's source offset and the end offset."""
        mapped, starts, output_lengths = self._map.apply(source)
        offsets = np.repeat(starts, output_lengths)
        if self._trim:
            single_space_offsets = offsets[
                (mapped == _SPACE) & np.repeat(output_lengths == 1, output_lengths)
            ]
            starts = np.setdiff1d(starts, single_space_offsets, assume_unique=True)
            keep_mask = ~_find_redundant_spaces(mapped, offsets)
            mapped = mapped[keep_mask]
            offsets = offsets[keep_mask]
        if not len(starts):
            return b"", np.array([len(source)])

        text = self._prefix + mapped.tobytes().replace(b" ", self._space)
        offsets = np.repeat(offsets, np.where(mapped == _SPACE, len(self._space), 1))
        offsets = np.concatenate(
            [np.repeat(starts[0], len(self._prefix)), offsets, [len(source)]]
        )
        end = len(text)
        while self._trim and text.endswith(self._space, 0, end):
            end -= len(self._space)
        trailing_offsets = np.repeat(offsets[end], len(self._suffix) + 1)
        return text[:end] + self._suffix, np.concatenate(
            [offsets[:end], trailing_offsets]
        )

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the n piece ids and their n + 1 boundary offsets in the source."""
        text, offsets = self.normalise(source)
        ids = np.array(self._cutter.encode(text.decode()), np.int32)
        byte_lengths = self._widths[ids]
        if self._cutter.unk_id() in ids:
            # Without byte fallback, a single unknown id can cover any number of characters.
            pieces = self._cutter.encode_as_pieces(text.decode())
            byte_lengths = np.array([len(piece.encode()) for piece in pieces])
        return ids, offsets[np.cumulative_sum(byte_lengths, include_initial=True)]


def _find_redundant_spaces(mapped: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and spaces that follow one emitted by an earlier prefix."""
    is_space = mapped == _SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(mapped) + 1))
    )
    return is_space & (
        (run_starts == 0) | (offsets != np.append(offsets, -1)[run_starts])
    )


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]
