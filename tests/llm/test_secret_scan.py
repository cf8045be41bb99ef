"""Test secret detection in plaintext and nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product
from urllib.parse import quote

import zstandard

from jetstrata.llm import unwrapping
from jetstrata.llm.secret_scan import find_secrets, mask_secrets, scan
from tests.compare import rows
from tests.llm.texts import make_documents_df, generate_text, with_edge_case_rows

FAKE_AWS_KEY = "AKIA" + "MADEUP0FOR0TESTS"


def make_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "wide": lambda text: text.translate({n: n + 0xFEE0 for n in range(0x21, 0x7F)}),
    "hex": lambda text: text.encode().hex().upper(),
    "base64": make_base64_encoder(bytes),
    "url_safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "gzip": make_base64_encoder(gzip.compress),
    "url_gzip": lambda text: quote(gzip.compress(text.encode())),
    "zlib": make_base64_encoder(zlib.compress),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lzma.compress),
    "zstd": make_base64_encoder(zstandard.compress),
}


def scan_spans(text, **kwargs):
    return [finding[:3] for finding in scan(text, **kwargs)]


def test_plaintext_matches_and_boundary_cases():
    assert scan_spans('😀 API_KEY" : "abc.12" token=short') == [("assign", 2, 20)]
    assert scan_spans(f"token={'ab' * 12}") == [("assign", 0, 30), ("hex", 6, 30)]
    assert scan_spans(f"{FAKE_AWS_KEY} {FAKE_AWS_KEY[:-1]} {'f' * 23}") == [
        ("access", 0, 20)
    ]
    assert scan_spans("token:token:abcdef") == []
    assert scan_spans("to\N{KELVIN SIGN}en=abcdefg") == []


def test_nested_encodings_map_to_source_span():
    for outer, inner in product(ENCODERS, repeat=2):
        encoded = ENCODERS[outer](ENCODERS[inner](FAKE_AWS_KEY))
        assert ("access", 4, 4 + len(encoded)) in scan_spans(f"é😀, {encoded} end"), (
            outer,
            inner,
        )


def test_span_covers_only_encoded_secret():
    text = ENCODERS["base64"](f"{'é' * 14}, {FAKE_AWS_KEY} and more after it")
    assert scan(text) == [("access", 40, 67, ["base64"])]
    assert scan("a%20b password%3Dhunter22 c") == [("assign", 6, 25, ["url"])]


def test_decodes_deeply_nested_and_line_wrapped_encodings():
    nested_text = "&" + "amp;" * 1100 + "#65;" + FAKE_AWS_KEY[1:]
    assert scan(nested_text) == [("access", 0, len(nested_text), ["unicode"] * 1101)]
    mime_base64 = base64.encodebytes(f"{'.' * 45}{FAKE_AWS_KEY}".encode()).decode()
    assert [finding[3] for finding in scan(mime_base64)] == [["folded", "base64"]]


def test_decoding_cycle_terminates(monkeypatch):
    def reverse_layer(layer, limit):
        yield unwrapping.Layer(
            layer.text[::-1], "mirror", layer, lambda *_: (0, len(layer.text))
        )

    monkeypatch.setattr(unwrapping, "_decodings", reverse_layer)
    assert [layer.text for layer in unwrapping.decode_layers("abc", 1000)] == [
        "abc",
        "cba",
        "abc",
    ]


def test_reports_decompression_bomb_and_skips_corrupt_data():
    gzip_bomb = ENCODERS["gzip"]("\0" * 10**7)
    assert ("unopened", 0, len(gzip_bomb)) in scan_spans(gzip_bomb, decoded_bytes=10**5)
    assert scan_spans(base64.b64encode(b"\x1f\x8b not really gzip").decode()) == []


def test_detects_nested_secret_next_to_decompression_bomb():
    gzip_bomb = ENCODERS["gzip"]("\0" * 10**7)
    encoded = ENCODERS["base64"](ENCODERS["zlib"](FAKE_AWS_KEY))
    text = f"{gzip_bomb} {encoded}"
    expected = [
        ("unopened", 0, len(gzip_bomb)),
        ("access", len(gzip_bomb) + 1, len(text)),
    ]
    assert scan_spans(text, decoded_bytes=10**5) == expected


def test_sparse_nested_escapes_in_long_text_do_not_exhaust_decode_budget():
    text = "\n".join(
        [
            generate_text(1, 20_000),
            "a%25252520b",
            "&amp;amp;amp;lt;",
            "ka\N{SOFT HYPHEN}lo",
        ]
    )
    assert scan_spans(text, decoded_bytes=0) == []
    _, *decoded = unwrapping.decode_layers(text, 10**9)
    assert sum(len(layer.text) for layer in decoded) < 100


def test_decodes_escapes_across_wrapped_base64_lines():
    first, second = (
        base64.encodebytes(f"{'.' * 45}{FAKE_AWS_KEY}".encode()).decode().split()
    )
    for line_end in ("\n", "\r\n"):
        text = line_end.join(
            ["see", ENCODERS["url"](first), ENCODERS["entities"](second), "end"]
        )
        assert [kind for kind, *_ in scan(text)] == ["access"]


def test_every_row_is_scanned(spark):
    long_text = generate_text(1, 100_000)
    docs_df = make_documents_df(
        spark,
        with_edge_case_rows(
            [f"a {FAKE_AWS_KEY}", f"{long_text} {ENCODERS['gzip'](FAKE_AWS_KEY)}"]
        ),
    )
    findings_df = find_secrets(docs_df).selectExpr("doc_id", "secrets.start")
    blank_rows = [(-3, []), (-2, []), (-1, [])]
    assert rows(findings_df) == [
        (None, [2]),
        *blank_rows,
        (0, [2]),
        (0, [2]),
        (1, []),
        (1, [len(long_text) + 1]),
    ]
    masked_df = mask_secrets(docs_df).filter("doc_id IN (-1, 0)").select("text")
    assert rows(masked_df) == [(None,), ("a " + "*" * 20,), ("a " + "*" * 20,)]
    assert find_secrets(make_documents_df(spark, [])).collect() == []
