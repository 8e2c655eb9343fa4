"""Credentials are found where they stand, also under layers of encoding. All of them are made up for the test."""

import base64
import bz2
import gzip
import lzma
from urllib.parse import quote

import pytest

from dcpulse.llm import secrets
from dcpulse.llm.secrets import KINDS, digest, find_secrets, secrets_in

ACCESS = "AKIA" + "MADEUP0TEST0KEY0"
PASSWORD = 'password = "made-up_for.tests"'


def encoded(text):
    return base64.b64encode(text.encode()).decode()


def spans(found):
    return [(KINDS[kind], start, end) for start, kind, end in found]


def test_plain_secrets():
    text = f"é {PASSWORD} {ACCESS} {'0f' * 12} token: short AKIASHORT {'0f' * 11}"
    plain, every = secrets_in(text)
    at = lambda s: text.index(s)
    expected = [
        ("assign", at("password"), at('" AKIA')), ("access", at(ACCESS), at(ACCESS) + 20), ("hex", at("0f"), at("0f") + 24),
    ]
    assert spans(plain)[:3] == expected and plain == every
    assert not secrets_in("token = abc, a key 1234")[0]


@pytest.mark.parametrize("wrap", [
    encoded, lambda s: encoded(encoded(s)), lambda s: quote(encoded(s), safe=""), lambda s: "".join(f"%{b:02X}" for b in s.encode()),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s), lambda s: base64.b64encode(gzip.compress(s.encode(), mtime=0)).decode(),
    lambda s: encoded("".join(f"\\x{ord(c):02x}" for c in encoded(s))),
])
def test_encoded_secrets_lie_where_the_encoded_text_does(wrap):
    hidden = wrap(ACCESS)
    plain, every = secrets_in(f"before {hidden} after")
    assert any(kind == "access" and 7 <= start < end <= 7 + len(hidden) for kind, start, end in spans(every))
    assert "access" not in [k for k, _, _ in spans(plain)]


@pytest.mark.parametrize("width", [64, 76, 10])
@pytest.mark.parametrize("pack", [bytes, lambda b: gzip.compress(b, mtime=0)])
def test_base64_wrapped_over_lines(width, pack):
    letters = "".join(chr(97 + i * i % 23) for i in range(50))
    body = base64.b64encode(pack(f"{letters} {ACCESS} {letters[::-1]} {letters}".encode())).decode()
    lines = "\n".join(body[i: i + width] for i in range(0, len(body), width))
    for before in ("", "as follows\n", "-----BEGIN DATA-----\n"):
        every = secrets_in(f"{before}{lines}\n-----END DATA-----")[1]
        assert any(kind == "access" and start >= len(before) and end <= len(before + lines) for kind, start, end in spans(every))


def test_base64_in_a_path():
    for path in ("/api/{}", "/api/v1/{}/more", "files/{}"):
        text = path.format(encoded(f"key {ACCESS}").rstrip("="))
        assert "access" in [kind for kind, _, _ in spans(secrets_in(text)[1])]


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress, lzma.compress])
def test_large_compressed_layers_are_read_in_pieces(monkeypatch, compress):
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "REPEATED", 100)
    for before in (0, 990, 2500):
        hidden = base64.b64encode(compress(("x " * (before // 2) + ACCESS + " y" * 2000).encode())).decode()
        assert spans(secrets_in(hidden)[1]) == [("access", 0, len(hidden))]


def test_odd_rows(spark, documents, no_documents):
    assert find_secrets(documents).count() == documents.count()
    assert find_secrets(no_documents).count() == 0
    row = digest(find_secrets(spark.createDataFrame([(1, f"x {ACCESS}"), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in row] == [(0, 1, 0, "access:2:22"), (0, 0, 0, "")]
