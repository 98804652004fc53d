"""Tests for detecting plaintext and encoded secrets. All credentials are synthetic."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import random
import zlib
from urllib.parse import quote

import pytest
import zstandard

from tests.llm.plain import reference_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from varve.llm import layers, queries, secret_scan
from varve.llm.secret_scan import find_secrets

KEY = "AKIA" + "MADEUP0123456789"
ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "references": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: "\u200b".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "wrapped base64": lambda text: base64.encodebytes(f"{'.' * 50}{text}".encode())
    .decode()
    .strip(),
    "gzip": lambda text: base64.urlsafe_b64encode(gzip.compress(text.encode()))
    .decode()
    .rstrip("="),
    "zlib": lambda text: base64.b64encode(zlib.compress(text.encode())).decode(),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
}
COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]


def test_plaintext_secrets_match_reference_spans(spark):
    fragments = [
        *'ToKen to\u212aen api_key = " AKIA A1B2C3D4 0123456789ab é\U0001f600 %3D'.split(),
        " : ",
        " ",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(1, 150_000)} {KEY}",
        *["".join(rng.choices(fragments, k=14)) for _ in range(3000)],
    ]
    rows = collect_by_id(
        secret_scan.scan(with_conflicting_columns(documents(spark, texts), "secrets"))
    )
    for doc_id, text in enumerate(texts):
        assert [
            secret[:3] for secret in rows[doc_id].secrets if not secret.encodings
        ] == reference_spans(text or "")


def test_digest_includes_only_full_plaintext_matches(spark, tmp_path):
    # The last text ends with more fake gzip headers than the scanner can decode.
    headers = "\x1f\x8b\x08\x08" * 50_000
    cases = [
        (None, (0, 0, 0), "", ""),
        (f'\U0001f600 Token = "{"0f" * 12}"', (1, 0, 1), "assign:2:35,hex:11:35", ""),
        (f"secret=short my_API_KEY':{KEY}", (1, 1, 0), "assign:16:45,access:25:45", ""),
        ("passwd=abcdef token%3Dabcdef", (1, 0, 0), "assign:0:13", ",assign:14:28"),
        (f"{KEY} {headers}", (0, 1, 0), "access:0:20", ",unread:0:200021"),
    ]
    documents(spark, [case[0] for case in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, (_, counts, plaintext_spans, other_spans) in enumerate(cases):
        assert rows[doc_id][1:] == (
            *counts,
            hashlib.sha256(plaintext_spans.encode()).hexdigest(),
            plaintext_spans + other_spans,
        )


def test_three_nested_encodings_are_decoded_and_mapped_to_source_offsets():
    for encodings in itertools.product(ENCODERS, repeat=3):
        encoded = f"key {KEY}."
        for encoding in encodings:
            encoded = ENCODERS[encoding](encoded)
        [finding] = [
            secret
            for secret in find_secrets(f"é 50%25 ({encoded}) more")
            if secret.kind == "access"
        ]
        assert 9 <= finding.start < finding.end <= 9 + len(encoded), encodings


def test_prefilter_matches_every_encoding(spark):
    texts = [encode(KEY) for encode in ENCODERS.values()] + [
        gzip.compress(KEY.encode()).decode("latin-1")
    ]
    assert all(
        row.secrets[0].kind == "access"
        for row in secret_scan.scan(documents(spark, texts)).collect()
    )


@pytest.mark.parametrize(
    ("text", "covered", "encodings"),
    [
        ("go to ?password%3Dhunter%32%32&x", "hunter%32%32", ["url"]),
        (r"{\"secret\": \"abc\u0064ef\"}", r"abc\u0064ef", ["unicode"]),
        (
            "a/b/c" + base64.b64encode(b"token=abcdef and more").decode(),
            "YWJjZGVm",
            ["base64"],
        ),
        (
            base64.b64encode("token=abcdef".encode("utf-16-le")).decode(),
            "YQBiAGMAZABlAGY",
            ["base64", "unicode"],
        ),
        ("token%" + "25" * 300 + "3Dabcdef", "abcdef", ["url"] * 301),
    ],
)
def test_span_covers_only_the_encoded_secret(text, covered, encodings):
    [finding] = [secret for secret in find_secrets(text) if secret.kind == "assign"]
    assert (text[finding.start : finding.end], finding.encodings) == (
        covered,
        encodings,
    )


def test_plaintext_secret_is_deduplicated_across_layers():
    assert [secret.encodings for secret in find_secrets(f"{KEY} %20 \\u0041")] == [[]]


def test_decoding_terminates_when_stream_decompresses_to_itself(monkeypatch):
    class IdentityDecompressor:
        unused_data = b""

        def decompress(self, data, max_length):
            return data

    monkeypatch.setitem(layers.DECOMPRESSORS, "echo", IdentityDecompressor)
    assert [
        (layer.text, is_complete)
        for layer, is_complete in layers.decode_layers("echo!")
    ] == [("echo!", True)]


def test_finds_secret_in_second_stream_after_url_path():
    streams = base64.b64encode(
        gzip.compress(b"nothing here") + gzip.compress(KEY.encode())
    ).decode()
    assert [
        secret.kind
        for secret in find_secrets(f"https://files.test/some/path/{streams}")
    ] == ["access"]


def test_redacts_embedded_streams_and_preserves_surrounding_text(spark):
    encoders = [
        quote,
        lambda data: "".join(f"\\x{byte:02x}" for byte in data),
        lambda data: data.decode("latin-1"),
    ]
    payloads = [
        encode(compress(f"{KEY} ".encode() * 9))
        for compress in COMPRESSORS
        for encode in encoders
    ]
    template = f"{generate_prose(1, 500)} <{{0}}> {generate_prose(2)} <{{0}}>"
    rows = collect_by_id(
        secret_scan.redact(documents(spark, list(map(template.format, payloads))))
    )
    assert [row.redacted for row in rows.values()] == [
        template.format("[REDACTED]")
    ] * len(payloads)


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_stream_embedded_in_blob_maps_to_its_base64_offsets(compress):
    stream = compress(f"{generate_prose(1, 2000)} {KEY}".encode())
    noise = random.Random(0).randbytes(2994)
    blob = base64.b64encode(stream[:6] + noise + stream + noise).decode()
    assert find_secrets(blob) == [
        ("access", 4000, 4000 + (len(stream) * 4 + 2) // 3, ["base64", "compressed"])
    ]


def test_streams_in_a_layer_share_decoded_size_limit():
    text = (
        zstandard.compress(b"." * (layers.DECODED_ALLOWANCE // 4)).decode("latin-1")
        * 12
    )
    decoded_layers = list(layers.decode_layers(text))
    assert (
        sum(len(layer.text) for layer, _ in decoded_layers)
        < 1.1 * layers.DECODED_ALLOWANCE
    )
    assert decoded_layers[0] == (layers.Layer(text), False)


def test_excessive_stream_headers_are_reported_as_unread():
    # Each fake gzip header treats the rest of the input as its filename field.
    text = "\x1f\x8b\x08\x08" * 50_000
    assert find_secrets(text) == [("unread", 0, len(text), [])]


def test_ignores_zlib_magic_in_formulas_but_decodes_truncated_stream():
    assert not find_secrets("so x^2=of2xaxwhere") and not find_secrets("so x^nb2xand")
    truncated = zlib.compress(f"{KEY} {generate_prose(1)}".encode(), 5)[:-20]
    assert truncated.startswith(b"x^") and [
        secret.kind
        for secret in find_secrets(f"{generate_prose(2)} {quote(truncated)}")
    ] == ["access"]


def test_embedded_image_is_scanned_once_with_no_findings():
    page = f"<img src='data:image/png;base64,{base64.b64encode(random.Random(0).randbytes(300_000)).decode()}'>"
    assert len(list(layers.decode_layers(page))) == 5 and not find_secrets(page)


@pytest.mark.parametrize(
    "hidden",
    [
        *[KEY.encode(codec) for codec in ("utf-16-le", "utf-16-be")],
        *[
            ENCODERS[name](KEY).encode()
            for name in ("url", "escapes", "references", "full width")
        ],
        quote(zlib.compress(KEY.encode())).encode(),
    ],
)
def test_finds_encoded_secret_in_large_binary_blob(hidden):
    noise = random.Random(0).randbytes(5999)
    blob = noise + b"\xff" + hidden + b"\xff" + noise
    [finding] = find_secrets(base64.b64encode(blob).decode())
    assert finding.kind == "access"
    assert (finding.start, finding.end) == pytest.approx(
        (8000, 8000 + len(hidden) * 4 / 3), abs=2
    )
    assert "access" in [
        secret.kind
        for secret in find_secrets(base64.b64encode(bz2.compress(blob)).decode())
    ]


@pytest.mark.parametrize("compress", [gzip.compress, lzma.compress, zstandard.compress])
def test_decompresses_concatenated_streams_with_same_codec(compress):
    streams = compress(generate_prose(1, 300).encode()) + compress(
        f"{generate_prose(2, 300)} {KEY}".encode()
    )
    [finding] = find_secrets(base64.b64encode(streams).decode())
    assert (finding.kind, finding.encodings[-1]) == ("access", "compressed")


@pytest.mark.parametrize(
    "compress",
    [
        gzip.compress,
        bz2.compress,
        lzma.compress,
        zstandard.ZstdCompressor(write_checksum=True).compress,
    ],
)
def test_finds_secret_in_stream_with_corrupt_trailer(compress):
    # The stream's last bytes are corrupted on purpose.
    corrupted = compress(f"{generate_prose(1, 300)} {KEY}".encode())[:-3] + b"\xff" * 3
    assert [
        secret.kind for secret in find_secrets(base64.b64encode(corrupted).decode())
    ] == ["access"]


@pytest.mark.parametrize("magic", layers.DECOMPRESSORS)
def test_random_bytes_with_magic_prefix_have_no_findings(magic):
    rng = random.Random(0)
    blobs = [magic.encode("latin-1") + rng.randbytes(length) for length in range(200)]
    assert not any(find_secrets(base64.b64encode(blob).decode()) for blob in blobs)


@pytest.mark.parametrize("compress", [bz2.compress, zstandard.compress])
def test_decompression_bomb_is_reported_as_unread(compress):
    bomb = (
        base64.b64encode(compress(b"." * 2 * layers.DECODED_ALLOWANCE))
        .decode()
        .rstrip("=")
    )
    assert ("unread", 4, 4 + len(bomb)) in [
        secret[:3] for secret in find_secrets(f"see {bomb}")
    ]


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    clean_text = generate_prose(3, 2000)
    texts = [
        f'token = "{"0f" * 20}", {ENCODERS["gzip"](KEY)}!',
        clean_text,
        clean_text,
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "redacted", "n_secrets")
    rows = collect_by_id(secret_scan.redact(docs))
    expected = [
        (3, 'token = "[REDACTED]", [REDACTED]!'),
        (0, clean_text),
        (0, clean_text),
        (0, ""),
    ]
    assert [
        (rows[doc_id].n_secrets, rows[doc_id].redacted) for doc_id in range(4)
    ] == expected
    assert not find_secrets(rows[0].redacted)
    assert (
        secret_scan.scan(docs.limit(0)).isEmpty()
        and secret_scan.redact(docs.limit(0)).isEmpty()
    )
