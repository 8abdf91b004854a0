"""Find secrets in texts, and report encoded ones only once their contents parse.

Assignments of passwords and tokens, access key ids and long hex strings are
known by their looks.  Private keys and signed tokens look like any other base64
or hex text, so each candidate is decoded: the nested lengths of a key's encoding
must add up to its end, and a signed token's header must be JSON that names its
algorithm.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of findings, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "key", "signed")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# Every assignment holds one of these, in any case.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# An encoded key is a DER sequence, whose first byte is 0x30: "M" and one of A-P in
# base64; the other form is the one of OpenSSH, which starts with its name.
_SSH = b"openssh-key-v1\0"
_KEY_START = re.compile(r"(?<![A-Za-z0-9+/=])(?:M[A-P][A-Za-z0-9+/]{6}|b3BlbnNzaC1rZXktdjEA)")
_KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{14,}")
# Keys are broken into lines, which JSON and shell strings write as \n.
_LINE = re.compile(r"([A-Za-z0-9+/]+)(?:\s|\\[nr])*")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])e[w-z0-9_-][A-Za-z0-9_-]*(?:\.[A-Za-z0-9_-]*){2,4}")

_INTEGER, _OCTETS, _NAME, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
# No private key is longer; the length of a candidate that claims more is not one.
_LONGEST_KEY = 1 << 20


def _header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, first byte and end of the DER value at ``at``; None if that can't be one."""
    if at + 2 > len(data):
        return None
    tag, size = data[at], data[at + 1]
    at += 2
    if size >= 0x80:
        width = size - 0x80
        if not 1 <= width <= 4 or at + width > len(data):
            return None
        size = int.from_bytes(data[at : at + width])
        at += width
    return tag, at, at + size


def der_values(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents of the DER values that fill ``data`` to its end; empty if they don't."""
    found, at = [], 0
    while at < len(data):
        head = _header(data, at)
        if head is None or head[2] > len(data):
            return []
        found.append((head[0], data[head[1] : head[2]]))
        at = head[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one DER encoded private key: RSA, DSA, EC or PKCS #8, also encrypted."""
    outer = der_values(data)
    if len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = der_values(outer[0][1])
    tags = [tag for tag, _ in inner]
    named = lambda i: tags[i] == _SEQUENCE and [t for t, _ in der_values(inner[i][1])][:1] == [_NAME]
    if tags == [_SEQUENCE, _OCTETS]:
        return named(0)
    if len(tags) < 2 or tags[0] != _INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    if set(tags) == {_INTEGER}:
        return len(tags) in (6, 9) and all(len(value) > 0 for _, value in inner)
    if tags[1] == _OCTETS:
        return inner[0][1] == b"\1" and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    return len(tags) > 2 and named(1) and tags[2] == _OCTETS


def _decoded(text: str, start: int, size: int) -> tuple[bytes, int] | None:
    """The first ``size`` bytes of the base64 lines at ``start``, and where they end."""
    need, parts, at = -(-size * 4 // 3), [], start
    while need:
        line = _LINE.match(text, at)
        if line is None:
            return None
        part = line[1][:need]
        parts.append(part)
        need -= len(part)
        at = line.end() if need else line.start() + len(part)
    joined = "".join(parts)
    return binascii.a2b_base64(joined + "=" * (-len(joined) % 4))[:size], at


def _ssh_size(text: str, start: int) -> int | None:
    """Bytes of the OpenSSH key at ``start``, by the lengths of its parts; None if it breaks off."""
    size, parts = len(_SSH), ["cipher", "derivation", "options", "count"]
    while parts:
        head = _decoded(text, start, size + 4) if size < _LONGEST_KEY else None
        if head is None:
            return None
        number, size = int.from_bytes(head[0][-4:]), size + 4
        if parts.pop(0) != "count":
            size += number
        elif 1 <= number <= 64:
            parts += ["public"] * number + ["private"]
        else:
            return None
    return size if size <= _LONGEST_KEY else None


def _keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of private keys in base64 or hex."""
    for found in _KEY_START.finditer(text):
        start = found.start()
        if found[0][0] == "b":
            size = _ssh_size(text, start)
        else:
            head = _header(binascii.a2b_base64(found[0]), 0)
            size = head[2] if head and head[2] <= _LONGEST_KEY else None
        data = _decoded(text, start, size) if size else None
        if data is None or text[data[1] : data[1] + 1].isalnum():
            continue
        if found[0][0] == "b" or is_private_key(data[0]):
            end = data[1]
            while text[end : end + 1] == "=":
                end += 1
            yield start, end
    for found in _KEY_HEX.finditer(text):
        if len(found[0]) % 2 == 0 and is_private_key(bytes.fromhex(found[0])):
            yield found.span()


def _json(part: str) -> object:
    """The JSON value that unpadded base64 text holds; None if it holds none."""
    try:
        return json.loads(binascii.a2b_base64(part.translate({45: 43, 95: 47}) + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None


def _signed(text: str) -> Iterator[tuple[int, int]]:
    """Spans of tokens with a signature or an encrypted body."""
    for found in _SIGNED.finditer(text):
        parts = found[0].split(".")
        header = _json(parts[0])
        if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
            continue
        parts = parts[: 5 if "enc" in header else 3]
        if len(parts) == (5 if "enc" in header else 3) and parts[-1] and (parts[1] or "enc" in header):
            yield found.start(), found.start() + len(".".join(parts))


def find(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings by start, then kind; a null text has none."""
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [("key", *span) for span in _keys(text)]
    spans += [("signed", *span) for span in _signed(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(text: Column) -> Column:
    """All findings in each whole text as an array of (kind, start, end).

    Positions count code points, and the end is exclusive.  Null and empty texts
    give an empty array.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [find(x.as_py()) for x in texts]
            ends = [0]
            for each in found:
                ends.append(ends[-1] + len(each))
            flat = list(zip(*chain.from_iterable(found), strict=True)) or [(), (), ()]
            fields = [pa.array(values, field.type) for values, field in zip(flat, SPAN, strict=True)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(SPAN)))

    return spans.asNondeterministic()(text)  # so that it runs once a row
