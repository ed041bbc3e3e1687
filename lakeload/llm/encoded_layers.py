"""Decode nested URL, Unicode, base64 and compression layers, and map decoded spans back to the original text."""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, product
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]

# Offsets of one replacement: (decoded start, decoded end, source start, source end).
Edit = tuple[int, int, int, int]

_PERCENT = re.compile(
    r"%(?:[0-7][0-9A-Fa-f]|[89A-Fa-f][0-9A-Fa-f](?:%[89A-Fa-f][0-9A-Fa-f])*)"
)

# Escaped code points, character references, full-width forms and zero-width characters.
_UNICODE = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|[\\/\"'nrt])"
    r"|%u[0-9A-Fa-f]{4}"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    r"|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}

# ASCII encoded as UTF-16 in either byte order, matched from the first null byte to the last.
_UTF16 = re.compile(r"\x00(?:[\t-~]\x00){7,}")

# Standard or URL-safe base64. A run may continue after a full-length line, as in MIME and PEM.
_BASE64 = re.compile(r"[\w+/-]{19,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_MIN_DIGITS = 19
_WHITE_SPACE = re.compile(r"\s+", re.ASCII)
_TOKEN = re.compile(r"\S+", re.ASCII)

# Lines of any width and indentation that may form one wrapped block of base64, possibly partly escaped.
# They could also be separate values, so both interpretations are decoded.
_WRAP = r"[ \t]*+[\r\n]\s*+"
_BASE64_BLOCK = re.compile(
    rf"(?<![\w+/-])[\w+/-]++(?:{_WRAP}[\w+/-]++)++(?:(?:{_WRAP})?=){{0,2}}", re.ASCII
)
_ESCAPED_BLOCK = re.compile(rf"(?<!\S)\S++(?:{_WRAP}\S++)++", re.ASCII)

# A logical line ending: a newline that does not follow a full-length wrapped line.
_STRETCH_END = re.compile(r"\n(?<![^ \n]{60}\n)")

# Decompress in chunks small enough that none expands to more than a few megabytes.
_INFLATE_STEP = 128
_MAX_XZ_MEMORY = 128 << 20

# Decompressor factories keyed by the magic bytes of gzip, zlib, Zstandard, bzip2 and xz.
_DECOMPRESSORS = {
    b"\x1f\x8b\x08": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    **dict.fromkeys(
        [b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"], zlib.decompressobj
    ),
    b"\x28\xb5\x2f\xfd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ\x00": lambda: lzma.LZMADecompressor(memlimit=_MAX_XZ_MEMORY),
}
_COMPRESSED = re.compile(b"|".join(map(re.escape, _DECOMPRESSORS)))


class Decoded(NamedTuple):
    """The ``text`` obtained by decoding a layer's ``source`` span from ``encoding``.

    ``to_source`` maps a span of the new layer back into ``source``. If None, every span maps to all of ``source``.
    """

    text: str
    encoding: str
    source: Span
    to_source: Callable[[Layer, int, int], Span] | None = None


@dataclass(frozen=True, eq=False, repr=False)
class Layer:
    """One level of ``text``: either the original input or content ``decoded`` from an ``outer`` layer."""

    text: str
    outer: Layer | None = None
    decoded: Decoded | None = None

    def _way_out(self) -> Iterator[Layer]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer

    @property
    def encodings(self) -> list[str]:
        """The chain of encodings decoded to reach this layer, outermost first."""
        return [layer.decoded.encoding for layer in self._way_out()][::-1]

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer to the span of the original text that encodes it."""
        for layer in self._way_out():
            to_source = layer.decoded.to_source
            start, end = (
                to_source(layer, start, end) if to_source else layer.decoded.source
            )
        return start, end

    @cached_property
    def byte_offsets(self) -> Sequence[int]:
        """The UTF-8 byte offset of each character, followed by the total byte length."""
        if self.text.isascii():
            return range(len(self.text) + 1)
        code_points = np.array([self.text]).view(np.uint32)
        widths = (
            np.uint8(1)
            + (code_points >= 0x80)
            + (code_points >= 0x800)
            + (code_points >= 0x10000)
        )
        # Each invalid UTF-8 byte is represented as a lone surrogate.
        widths[code_points >> 8 == 0xDC] = 1
        return np.insert(widths, 0, 0).cumsum(dtype=np.uint32).data


def _as_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _as_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _replace_matches(
    text: str, source: Span, pattern: re.Pattern, replace_fn: Callable[[str], str]
) -> tuple[str, list[Edit]]:
    """Apply ``replace_fn`` to each match in the ``source`` span of ``text``; return the new text and its edits."""
    span_start, span_end = source
    edits = [(0, 0, span_start, span_start)]

    def replace(match: re.Match) -> str:
        replacement, (_, end, _, source_end) = replace_fn(match[0]), edits[-1]
        start = span_start + match.start() + end - source_end
        edits.append(
            (
                start,
                start + len(replacement),
                span_start + match.start(),
                span_start + match.end(),
            )
        )
        return replacement

    return pattern.sub(replace, text[span_start:span_end]), edits


def _map_span_to_source(edits: list[Edit], _: Layer, start: int, end: int) -> Span:
    def map_position(position: int) -> Span:
        _, edit_end, source_start, source_end = edits[
            bisect_right(edits, position, key=itemgetter(0)) - 1
        ]
        source_position = source_end + position - edit_end
        return (
            (source_start, source_end)
            if position < edit_end
            else (source_position, source_position + 1)
        )

    return map_position(start)[0], map_position(end - 1)[1]


def _decode_percent_escape(escape: str) -> str:
    return _as_text(bytes.fromhex(escape.replace("%", "")))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return _CONTROLS.get(escape[1], escape[1])
    character = chr(int(escape[2:].strip("{}"), 16))
    return "\ufffd" if unicodedata.category(character) == "Cs" else character


def _find_block_spans(text: str, pattern: re.Pattern) -> list[Span]:
    return [
        match.span() for match in pattern.finditer(text) if len(match[0]) > _MIN_DIGITS
    ]


def _find_enclosing_spans(text: str, pattern: re.Pattern) -> Iterator[Span]:
    """Yield the spans of logical lines that contain a match, then of matching wrapped blocks that cross such lines."""
    if not (match := pattern.search(text)):
        return
    boundaries = [
        0,
        *(line_break.end() for line_break in _STRETCH_END.finditer(text)),
        len(text),
    ]
    while match:
        index = bisect_right(boundaries, match.start())
        yield boundaries[index - 1], boundaries[index]
        match = pattern.search(text, boundaries[index])
    for start, end in _find_block_spans(text, _ESCAPED_BLOCK):
        if boundaries[bisect_right(boundaries, start)] < end and pattern.search(
            text, start, end
        ):
            yield start, end


def _decode_escapes(
    text: str, encoding: str, pattern: re.Pattern, decode_fn: Callable[[str], str]
) -> Iterator[Decoded]:
    """Decode escapes within their enclosing line or block, since a secret may be only partly escaped. Other lines are
    not copied, so deep nesting in one place does not multiply the work on a long text.
    """
    for source in _find_enclosing_spans(text, pattern):
        decoded_text, edits = _replace_matches(text, source, pattern, decode_fn)
        yield Decoded(
            decoded_text, encoding, source, partial(_map_span_to_source, edits)
        )


def _map_utf16_span(source: Span, first: int, _: Layer, start: int, end: int) -> Span:
    return max(source[0], first + 2 * start - 1), min(source[1], first + 2 * end)


def _decode_utf16_runs(text: str) -> Iterator[Decoded]:
    for match in _UTF16.finditer(text):
        source = max(0, match.start() - 1), min(len(text), match.end() + 1)
        first = source[0] if match.start() else 1
        yield Decoded(
            text[first : source[1] : 2],
            "utf-16",
            source,
            partial(_map_utf16_span, source, first),
        )


def _map_base64_span(
    edits: list[Edit], offset: int, n_chars: int, layer: Layer, start: int, end: int
) -> Span:
    """Map a decoded span to the four-character base64 groups that encode its bytes."""
    start_group = layer.byte_offsets[start] // 3
    end_group = (layer.byte_offsets[end] + 2) // 3
    return _map_span_to_source(
        edits, layer, offset + 4 * start_group, min(n_chars, offset + 4 * end_group)
    )


def _decode_base64_alignments(text: str, source: Span) -> Iterator[Decoded]:
    """Decode a run at all four alignments, since it may start with an unrelated prefix such as a URL path."""
    encoded, edits = _replace_matches(text, source, _WHITE_SPACE, lambda _: "")
    for offset in range(4):
        payload = encoded[offset:].rstrip("=")
        decoded_text = _as_text(
            base64.urlsafe_b64decode(
                payload[: len(payload) - (len(payload) % 4 == 1)] + "=="
            )
        )
        yield Decoded(
            decoded_text,
            "base64",
            source,
            partial(_map_base64_span, edits, offset, len(encoded)),
        )


def _find_equal_width_spans(text: str, block: Span) -> Iterator[Span]:
    """Yield spans of consecutive equal-width lines in a block, with and without the preceding and following line."""
    lines = [match.span() for match in _TOKEN.finditer(text, *block)]
    for _, group in groupby(range(len(lines)), lambda i: lines[i][1] - lines[i][0]):
        indices = list(group)
        for first, last in product(
            (indices[0] - 1, indices[0]), (indices[-1], indices[-1] + 1)
        ):
            if (
                0 <= first < last < len(lines)
                and lines[last][1] - lines[first][0] > _MIN_DIGITS
            ):
                yield lines[first][0], lines[last][1]


def _decode_base64_payloads(
    text: str, get_limit: Callable[[], int]
) -> Iterator[Decoded]:
    """Decode base64 runs and wrapped blocks. A block match can include adjacent words, which would hide a raw deflate
    stream because it has no magic bytes, so sub-spans of each block are also checked for one.
    """
    blocks = _find_block_spans(text, _BASE64_BLOCK)
    sources = dict.fromkeys(
        [*(match.span() for match in _BASE64.finditer(text)), *blocks]
    )
    for source in sources:
        yield from _decode_base64_alignments(text, source)
    for span in dict.fromkeys(
        span
        for block in blocks
        for span in _find_equal_width_spans(text, block)
        if span not in sources
    ):
        candidate = next(_decode_base64_alignments(text, span))
        if _inflate_raw(_as_bytes(candidate.text), get_limit()):
            yield candidate


def _inflate(stream: Any, data: bytes, start: int, limit: int) -> tuple[bytes, int]:
    """Decompress from ``start`` until the stream ends, fails or exceeds ``limit`` bytes. Return the content and the end
    offset. A stream that exceeds the limit is assumed to span the rest of ``data``."""
    # A few bytes of bzip2 can expand to tens of megabytes, so cap its output explicitly.
    cap_output = isinstance(stream, bz2.BZ2Decompressor)
    content, end = bytearray(), start
    while end < len(data) and not stream.eof and len(content) <= limit:
        chunk = data[end : end + _INFLATE_STEP]
        end += len(chunk)
        try:
            content += (
                stream.decompress(chunk, limit + 1 - len(content))
                if cap_output
                else stream.decompress(chunk)
            )
        except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
            break
    return bytes(content), (
        len(data) if len(content) > limit else end - len(stream.unused_data)
    )


def _inflate_raw(data: bytes, limit: int) -> bytes:
    """Decompress a raw deflate stream. Return empty bytes unless it spans all of ``data`` or exceeds ``limit``."""
    stream = zlib.decompressobj(-zlib.MAX_WBITS)
    content, end = _inflate(stream, data, 0, limit)
    return content if (stream.eof and end == len(data)) or len(content) > limit else b""


def _decompress_payloads(
    layer: Layer, get_limit: Callable[[], int]
) -> Iterator[Decoded]:
    """Decompress streams found by their magic bytes anywhere in a layer, then try the whole layer as raw deflate."""
    data = _as_bytes(layer.text)
    for match in _COMPRESSED.finditer(data):
        content, end = _inflate(
            _DECOMPRESSORS[match[0]](), data, match.start(), get_limit()
        )
        if content:
            source = bisect_left(layer.byte_offsets, match.start()), bisect_left(
                layer.byte_offsets, end
            )
            yield Decoded(_as_text(content), "compressed", source)
    if content := _inflate_raw(data, get_limit()):
        yield Decoded(_as_text(content), "compressed", (0, len(layer.text)))


def _decodings(layer: Layer, get_limit: Callable[[], int]) -> Iterator[Decoded]:
    yield from _decode_escapes(layer.text, "url", _PERCENT, _decode_percent_escape)
    yield from _decode_escapes(layer.text, "unicode", _UNICODE, _decode_unicode_escape)
    yield from _decode_utf16_runs(layer.text)
    yield from _decode_base64_payloads(layer.text, get_limit)
    if layer.outer:
        yield from _decompress_payloads(layer, get_limit)


def decode_layers(text: str, max_decoded_bytes: int) -> Iterator[tuple[Layer, bool]]:
    """Yield ``(layer, is_expanded)`` for ``text`` and each nested layer, outer first, until nothing new is decoded.

    Layers are deduplicated by original span and content, which breaks cycles and makes the order of independent
    decodings irrelevant. A layer larger than half of the remaining ``max_decoded_bytes`` budget, such as a
    decompression bomb, is yielded with False: it may be truncated and is not decoded further.
    """
    worklist, seen, remaining_bytes = deque([Layer(text)]), set(), max_decoded_bytes

    def get_limit() -> int:
        return remaining_bytes // 2

    while worklist:
        layer = worklist.popleft()
        yield layer, True
        for decoded in _decodings(layer, get_limit):
            data = _as_bytes(decoded.text)
            dedup_key = layer.locate(*decoded.source), hashlib.sha256(data).digest()
            if not data or dedup_key in seen:
                continue
            seen.add(dedup_key)
            inner = Layer(decoded.text, layer, decoded)
            if len(data) > get_limit():
                yield inner, False
            else:
                worklist.append(inner)
            remaining_bytes -= min(len(data), get_limit())
