"""Private keys as they stand in configuration files and quoted strings.

All keys are made up for the tests and open nothing.
"""

from __future__ import annotations

import base64
import json
import textwrap

import pytest

from fernlake.llm import secrets


def der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


RSA = der(0x30, der(2, b"\0") + der(2, bytes(range(1, 250))) + der(2, b"\1\0\1"))
SSH = secrets.SSH_MAGIC + (b"\0\0\0\4none" * 2) + bytes(4) + b"\0\0\0\1" + bytes(range(200))


@pytest.mark.parametrize("key", [RSA, SSH])
def test_keys_in_quoted_and_indented_text(key):
    lines = textwrap.fill(base64.b64encode(key).decode(), 64)
    armoured = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
    quoted = json.dumps({"k": armoured})
    texts = [armoured, armoured.replace("\n", "\r\n"), quoted, json.dumps(quoted),
             json.dumps(armoured.replace("\n", "\r\n")), json.dumps(textwrap.indent(armoured, "\t")),
             "k: |\n" + textwrap.indent(armoured, "    "), textwrap.indent(armoured, "\t")]
    for text in texts:
        assert [s[0] for s in secrets.find_secrets(text)] == ["key"], text
        left = secrets.redact(text)
        assert not any(line in left for line in lines.split("\n"))
        assert "BEGIN" in left and "END" in left


def test_each_line_may_start_a_key():
    one = base64.b64encode(RSA).decode()
    other = "A1b2" * 12
    text = f"  {other}\n  {one}\n  {one}\n  next: 1"
    assert secrets.redact(text) == f"  {other}\n  [secret]\n  [secret]\n  next: 1"
