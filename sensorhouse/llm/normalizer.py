"""SentencePiece text normalization that tracks the source offset of every output byte."""

from collections.abc import Iterator

import numpy as np

SPACE_MARK = "▁".encode()

# Field numbers and one piece type from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def disable_normalization(model: bytes) -> bytes:
    """Return the model with normalization disabled. Appended protobuf values override earlier ones."""
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


class CharacterMap:
    """A precompiled character map: a double-array trie of byte strings, then their null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._label = units & 0x800000FF
        self._step = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_key = units & 0x100 != 0
        self._value = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_size :]

    def replace(
        self, text: bytes, source_offsets: np.ndarray
    ) -> tuple[bytes, np.ndarray]:
        """Replace leftmost-longest matches, mapping each replacement to the source offset of its match."""
        parts, part_offsets, cursor = [], [], 0
        for start, end, value in self._longest_keys(text, np.unique(source_offsets)):
            if start >= cursor:
                replacement = self._replacements[
                    value : self._replacements.index(0, value)
                ]
                parts += text[cursor:start], replacement
                part_offsets += source_offsets[cursor:start], np.full(
                    len(replacement), start
                )
                cursor = end
        return b"".join([*parts, text[cursor:]]), np.concatenate(
            [*part_offsets, source_offsets[cursor:]]
        )

    def _longest_keys(self, text: bytes, starts: np.ndarray) -> list[list[int]]:
        """Return the start, end and value of the longest match, if any, at each start, in one vectorized traversal."""
        data = np.frombuffer(text, np.uint8)
        ends = starts.copy()
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        positions = starts
        nodes = np.full(len(starts), self._step[0])
        while active.size:
            nodes = nodes ^ data[positions]
            is_match = self._label[nodes] == data[positions]
            active = active[is_match]
            positions = positions[is_match] + 1
            nodes = nodes[is_match]
            is_key = self._ends_key[nodes]
            nodes = nodes ^ self._step[nodes]
            ends[active[is_key]], values[active[is_key]] = (
                positions[is_key],
                self._value[nodes[is_key]],
            )
            in_bounds = positions < len(data)
            active = active[in_bounds]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]
        return np.stack([starts, ends, values], axis=1)[ends > starts].tolist()


class Normalizer:
    def __init__(self, model: bytes):
        normalizer_spec = _parse_submessage(model, _NORMALIZER)
        trainer_spec = _parse_submessage(model, _TRAINER)
        self._map = (
            CharacterMap(normalizer_spec[_CHARACTER_MAP])
            if normalizer_spec.get(_CHARACTER_MAP)
            else None
        )
        self._adds_space = normalizer_spec.get(_DUMMY_PREFIX, True)
        self._squeezes = normalizer_spec.get(_SQUEEZE_SPACES, True)
        self._space = SPACE_MARK if normalizer_spec.get(_ESCAPE_SPACES, True) else b" "
        piece_types = (
            dict(_fields(piece)).get(_PIECE_TYPE)
            for number, piece in _fields(model)
            if number == _PIECES
        )
        if (
            trainer_spec.get(_SPACE_AS_SUFFIX_FIELD)
            or self._map
            and _USER_DEFINED in piece_types
        ):
            raise ValueError(
                "spaces as suffixes, and user-defined pieces beside a character map, are not supported"
            )

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, followed by the end offset."""
        if not text:
            return text, np.zeros(1, np.int64)
        end = len(text)
        source_offsets = np.maximum.accumulate(
            np.arange(end) * (np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        )
        if self._map:
            text, source_offsets = self._map.replace(text, source_offsets)
        if self._squeezes:
            data = np.frombuffer(text, np.uint8)
            keep_mask = (data != ord(" ")) | (
                np.append(ord(" "), data)[:-1] != ord(" ")
            )
            text = data[keep_mask].tobytes()
            source_offsets = source_offsets[keep_mask]
        source_offsets = np.append(source_offsets, end)
        if self._adds_space:
            text = b" " + text
            source_offsets = np.append(source_offsets[0], source_offsets)
        widths = np.where(
            np.frombuffer(text + b".", np.uint8) == ord(" "), len(self._space), 1
        )
        text = text.replace(b" ", self._space)
        source_offsets = np.repeat(source_offsets, widths)
        size = len(text)
        while self._squeezes and text.endswith(self._space, 0, size):
            size -= len(self._space)
        return text[:size], source_offsets[: size + 1]


def _parse_submessage(parent: bytes, field_number: int) -> dict:
    return dict(
        _fields(
            b"".join(
                value for number, value in _fields(parent) if number == field_number
            )
        )
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
