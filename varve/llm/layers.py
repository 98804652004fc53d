"""Decode nested text encodings layer by layer, tracking the source offset of each character.

Decoded bytes are stored as Latin-1 text so that decoders can be chained in any order.
"""

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Decoded size budget per text: a fixed number of characters, plus a multiple of the input length.
DECODED_ALLOWANCE, DECODED_PER_CHARACTER = 1 << 24, 32

URL_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
# Matches string and markup escapes, full-width and zero-width characters (including their UTF-8 byte sequences), and
# UTF-16 null bytes.
UNICODE_OBFUSCATION = re.compile(
    r"""\\(?:u[0-9A-Fa-f]{4}|U0000[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,4}\}|x[0-9A-Fa-f]{2}|["'/\\nrt])"""
    r"|&(?:#[0-9]{1,5}|#[xX][0-9A-Fa-f]{1,4}|amp|apos|quot);"
    "|[\0\u200b-\u200d\u2060\ufeff\uff01-\uff5e]|\xe2\x80[\x8b-\x8d]|\xef[\xbb-\xbd][\x80-\xbf]"
)
NAMED_ESCAPES = {
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    "&amp;": "&",
    "&apos;": "'",
    "&quot;": '"',
}
# Text embedded in binary data: printable ASCII and UTF-8 obfuscation characters, optionally separated by UTF-16 null
# bytes. No secret, plain or encoded, is shorter than "token=abcdef".
MIN_SECRET_LENGTH = 12
TEXT_RUN = re.compile(
    rf"(?:(?:[\t\n\r -~]|\xe2\x80[\x8b-\x8d]|\xef[\xbb-\xbd][\x80-\xbf])\0*+){{{MIN_SECRET_LENGTH},}}+"
)
# Standard and URL-safe base64 alphabets. Long lines may wrap, as they do in email and key files.
BASE64_DIGIT, SHORTEST_BASE64 = "[A-Za-z0-9+/_-]", 16
BASE64_RUN = re.compile(
    rf"{BASE64_DIGIT}{{{SHORTEST_BASE64},}}(?:(?<={BASE64_DIGIT}{{60}})\r?\n{BASE64_DIGIT}+)*"
)
# Number of leading garbage bytes to tolerate when a prefix, such as a path, is decoded along with the base64 payload.
LEAD_IN = 256
# Decompressor factories, keyed by the magic bytes of each format.
DECOMPRESSORS = {
    "\x1f\x8b\x08": partial(zlib.decompressobj, 31),
    **dict.fromkeys(
        ["\x78\x01", "\x78\x5e", "\x78\x9c", "\x78\xda"], zlib.decompressobj
    ),
    "BZh": bz2.BZ2Decompressor,
    "\xfd7zXZ": lzma.LZMADecompressor,
    "\x28\xb5\x2f\xfd": lambda: _ZstandardStream(),
}
# Read streams in chunks so that a false magic-byte match is cheap regardless of the layer's length.
STREAM_CHUNK_SIZE = 1024
PRINTABLE = re.compile(rb"[\t\n\r -~]*")
# A Zstandard chunk of this many bytes decompresses to at most two megabytes.
ZSTANDARD_CHUNK_SIZE = 64
# A text with no match for this pattern has nothing to decode.
ANY_ENCODING = "|".join(
    [
        URL_ESCAPE.pattern,
        UNICODE_OBFUSCATION.pattern,
        f"{BASE64_DIGIT}{{{SHORTEST_BASE64}}}",
        *map(re.escape, DECOMPRESSORS),
    ]
)


class Layer(NamedTuple):
    """A decoded text. ``to_parent`` maps a span of it to the source span in the parent layer."""

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer back to its span in the original text."""
        layer = self
        while layer.parent:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to reach this layer, outermost first."""
        layer, names = self, []
        while layer.parent:
            names.append(layer.encoding)
            layer = layer.parent
        return names[::-1]


class _BudgetExceeded(Exception):
    """Raised when the size budget runs out before all of a layer's streams are decompressed."""


def decode_layers(text: str) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and its decoded layers breadth-first, each with a flag for whether it was expanded within budget.

    Layers are deduplicated by text and source span, which breaks cycles. Depth is unlimited; only the total decoded
    size is capped, at a level that only a decompression bomb reaches.
    """
    budget = DECODED_ALLOWANCE + DECODED_PER_CHARACTER * len(text)
    queue = deque([Layer(text)])
    seen = {(text, (0, len(text)))}
    complete_streams = set()
    while queue:
        layer = queue.popleft()
        within_budget = budget >= 0
        try:
            for child in (
                _decode_layer(layer, budget + 1, complete_streams)
                if within_budget
                else ()
            ):
                if (
                    child.text
                    and (dedup_key := (child.text, child.origin(0, len(child.text))))
                    not in seen
                ):
                    seen.add(dedup_key)
                    queue.append(child)
                    budget -= len(child.text)
        except _BudgetExceeded:
            within_budget = False
        yield layer, within_budget


def _decode_layer(
    layer: Layer, max_length: int, complete_streams: set
) -> Iterator[Layer]:
    runs = (
        [run.span() for run in TEXT_RUN.finditer(layer.text)]
        if _is_binary(layer)
        else [(0, len(layer.text))]
    )
    for run in runs:
        yield from _unescape_run(
            layer, run, "url", URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))
        )
        yield from _unescape_run(
            layer, run, "unicode", UNICODE_OBFUSCATION, _deobfuscate
        )
    yield from _decode_base64_runs(layer)
    yield from _decompress_streams(layer, max_length, complete_streams)


def _is_binary(layer: Layer) -> bool:
    """Detect binary layers, such as images, by their share of invalid UTF-8. Only their text runs have real escapes."""
    if layer.encoding not in ("base64", "compressed"):
        return False
    return (
        layer.text.encode("latin-1").decode(errors="replace").count("\ufffd")
        > LEAD_IN + len(layer.text) / 4
    )


def _deobfuscate(found: str) -> str:
    if found in NAMED_ESCAPES:
        return NAMED_ESCAPES[found]
    if found[0] == "\\":
        return chr(int(found[2:].strip("{}"), 16)) if len(found) > 2 else found[1]
    if found[0] == "&":
        return chr(int(found[3:-1], 16) if found[2] in "xX" else int(found[2:-1]))
    if len(found) > 1:
        return found.encode("latin-1").decode()
    return unicodedata.normalize("NFKC", found) if found >= "\uff01" else ""


def _unescape_run(
    layer: Layer,
    run: Span,
    encoding: str,
    pattern: re.Pattern,
    unescape: Callable[[str], str],
) -> Iterator[Layer]:
    """Yield the entire run with its escapes decoded, since only part of a secret may be escaped."""
    run_start, run_end = run
    decoded_starts, replacements, chars_removed = [0], [(run_start, run_start, 0)], 0

    def replace(match: re.Match) -> str:
        nonlocal chars_removed
        value = unescape(match[0])
        decoded_starts.append(match.start() - chars_removed)
        replacements.append(
            (run_start + match.start(), run_start + match.end(), len(value))
        )
        chars_removed += len(match[0]) - len(value)
        return value

    def get_source_span(position: int) -> Span:
        index = bisect_right(decoded_starts, position) - 1
        start, end, length = replacements[index]
        offset = position - decoded_starts[index] - length
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    text, num_replacements = pattern.subn(replace, layer.text[run_start:run_end])
    if num_replacements:
        yield Layer(
            text,
            encoding,
            layer,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run, skipping plain words. Try all four alignments, since the payload may have a prefix."""
    for run in BASE64_RUN.finditer(layer.text):
        if run[0].isalpha() and (run[0][1:].islower() or run[0].isupper()):
            continue
        digits, positions = "".join(run[0].split()).replace("-", "+").replace(
            "_", "/"
        ), range(*run.span())
        if len(digits) < len(positions):
            positions = [pos for pos in positions if not layer.text[pos].isspace()]
        for offset in range(min(4, len(digits) - SHORTEST_BASE64 + 1)):
            payload = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
            decoded = binascii.a2b_base64(f"{payload}==").decode("latin-1")
            yield Layer(
                decoded,
                "base64",
                layer,
                partial(_base64_source_span, positions, offset),
            )


def _base64_source_span(
    places: range | list[int], skipped: int, start: int, end: int
) -> Span:
    """Map a span of decoded bytes (8 bits each) to the source span of base64 digits (6 bits each)."""
    return places[skipped + start * 8 // 6], places[skipped + (end * 8 - 1) // 6] + 1


def _decompress_streams(
    layer: Layer, max_length: int, complete_streams: set
) -> Iterator[Layer]:
    """Decompress every stream in a layer, up to any truncation or corruption, within a shared ``max_length`` budget.

    ``complete_streams`` tracks where complete streams start, so a copy corrupted by unescaping is not treated as new.
    """
    data = memoryview(layer.text.encode("latin-1", "replace"))
    for magic, new_stream in DECOMPRESSORS.items():
        start = -1
        while (start := layer.text.find(magic, start + 1)) >= 0:
            if max_length <= 0:
                raise _BudgetExceeded
            decompress = partial(
                _decompress_stream, new_stream, data[start:], max_length
            )
            content, length, status = decompress(len(data))
            location = _place(layer, start)
            if status == "whole":
                complete_streams.add(location)
            # A two-byte magic number can occur by chance, in random data or in a formula such as x^2, and the bytes
            # after it could decompress to something that looks like a secret.
            is_false_positive = len(magic) <= 2 and (
                status == "damaged" or PRINTABLE.fullmatch(data, start, start + length)
            )
            is_valid = status == "whole" or not (
                is_false_positive or location in complete_streams
            )
            if is_valid and status == "damaged":
                content, length, _ = decompress(length - STREAM_CHUNK_SIZE)
            max_length -= max(len(content), length - STREAM_CHUNK_SIZE)
            if is_valid:
                yield Layer(
                    content.decode("latin-1"),
                    "compressed",
                    layer,
                    partial(_stream_source_span, start, length),
                )
            elif max_length <= 0:
                raise _BudgetExceeded


def _place(layer: Layer, position: int) -> tuple:
    """Return a canonical key for a position that is stable across URL and Unicode unescaping."""
    while layer.encoding in ("url", "unicode"):
        position = layer.to_parent(position, position + 1)[0]
        layer = layer.parent
    return layer.text, position, layer.origin(position, position + 1)


def _stream_source_span(first: int, length: int, start: int, end: int) -> Span:
    """Map any span of decompressed content to the entire compressed stream."""
    return first, first + length


def _decompress_stream(
    new_stream: Callable, data: memoryview, max_length: int, sound: int
) -> tuple[bytearray, int, str]:
    """Decompress from the start of ``data``. Return the content, bytes consumed, and "whole", "cut" or "damaged".

    A corrupt chunk produces no output, so input after the first ``sound`` bytes is read one byte at a time. If the
    output reaches ``max_length``, the end of the stream is unknown and all of ``data`` is reported as consumed.
    """
    stream = new_stream()
    content = bytearray()
    position = 0
    eof = False
    try:
        while position < len(data) and len(content) < max_length and not eof:
            chunk = bytes(
                data[
                    position : position
                    + min(max(sound - position, 1), STREAM_CHUNK_SIZE)
                ]
            )
            position += len(chunk)
            while len(content) < max_length and (
                output := stream.decompress(chunk, max_length - len(content))
            ):
                content += output
                chunk = b""
            eof = getattr(stream, "eof", False)
    except EOFError:
        eof = True
    except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        return content, position, "damaged"
    return (
        (content, position - len(stream.unused_data), "whole")
        if eof
        else (content, len(data), "cut")
    )


class _ZstandardStream:
    """Zstandard adapter that supports ``max_length``, like the standard library's decompressors."""

    def __init__(self):
        self.stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof = False
        self.unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        stream = self.stream
        content = bytearray()
        position = 0
        if stream.eof:
            raise EOFError
        while position < len(data) and len(content) < max_length and not stream.eof:
            content += stream.decompress(
                data[position : position + ZSTANDARD_CHUNK_SIZE]
            )
            position += ZSTANDARD_CHUNK_SIZE
        if stream.eof:
            self.eof, self.unused_data = True, stream.unused_data + data[position:]
        return bytes(content[:max_length])
