"""Secrets in texts: patterns for the common forms, structure checks for encoded keys and tokens.

Three patterns report what looks like a credential by its form: an assignment to a
password-like name, a cloud access key id, a long hex string.  Encoded candidates are only
reported after decoding: base64 and hex must hold a key encoding whose nested lengths
add up (DER or the SSH wire format), a signed token must start with a JSON header that names
its algorithm.  A long random-looking string alone is therefore never reported by these kinds.

Spans count code points, the end excluded.  A null or empty text has no spans.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from edgeworks.llm.textbatch import map_texts

#: Kinds by pattern, then kinds by structure; spans that start together are listed in this order.
PATTERN_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("signed_token", "encoded_key")
_RANK = {kind: i for i, kind in enumerate(PATTERN_KINDS + STRUCTURE_KINDS)}

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Hex that may hold an encoded key, in either case or both.
_HEX_CODE = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}")
_SIGNED = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: Keys are stored on one line or wrapped into lines of 40 characters or more.  A key's first line begins as a
#: DER sequence, an SSH length or an SSH private key does.
_KEY_START = re.compile(r"(?=M[A-P]|AAAA|b3BlbnNzaC1r)[A-Za-z0-9+/_-]{40,}")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])" + _KEY_START.pattern + r"(?:\r?\n[A-Za-z0-9+/_-]+)*+")
_LINE = re.compile("[A-Za-z0-9+/_-]+")
_PADDING = re.compile("={0,2}")

_SSH_NAMES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-", b"sk-ssh-", b"sk-ecdsa-")
_SSH_PRIVATE = b"openssh-key-v1\0"
#: Keys have a dozen fields at most, and files a few keys.
MOST_FIELDS = 32


class Decoded:
    """Bytes of base64 text from ``low`` on, decoded only where they are read."""

    def __init__(self, code: str, low: int):
        self.code, self.low, self.size = code, low, (len(code) - low) * 3 // 4

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int | slice) -> int | bytes:
        if isinstance(at, int):
            return self[at : at + 1][0]
        start, stop, _ = at.indices(self.size)
        first = start // 3
        code = self.code[self.low + 4 * first : self.low + (stop * 4 + 2) // 3]
        return base64.b64decode(code + "=" * (-len(code) % 4))[start - 3 * first :]


def _der_value(data: bytes | Decoded, low: int, high: int) -> tuple[int, int, int] | None:
    """Tag and content limits of the DER value that begins at ``low`` and ends by ``high``, or None."""
    if high - low < 2:
        return None
    tag, size, at = data[low], data[low + 1], low + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > high:
            return None
        size, at = int.from_bytes(data[at : at + width]), at + width
    return (tag, at, at + size) if at + size <= high else None


def _der_fields(data: bytes | Decoded, low: int, high: int) -> list[tuple[int, int, int]] | None:
    """The DER values that fill ``data[low:high]`` exactly, or None if there are none or too many for a key."""
    out = []
    while low < high:
        found = _der_value(data, low, high)
        if not found or len(out) == MOST_FIELDS:
            return None
        out.append(found)
        low = found[2]
    return out


def der_key_size(data: bytes | Decoded) -> int | None:
    """Size of the DER key that ``data`` begins with: a sequence with an integer or an algorithm sequence."""
    outer = _der_value(data, 0, len(data))
    inner = _der_fields(data, *outer[1:]) if outer and outer[0] == 0x30 else None
    if not inner or len(inner) < 2:
        return None
    for tag, low, high in inner[:2]:
        first = _der_value(data, low, high) if tag == 0x30 else None
        if first and first[0] in (0x02, 0x06) and _der_fields(data, low, high):
            return outer[2]
    plain = inner[0][0] == 0x02 and all(tag in (0x02, 0x04, 0x30, 0xA0, 0xA1) for tag, _, _ in inner)
    return outer[2] if plain else None


def _ssh_field(data: bytes | Decoded, at: int) -> int | None:
    """End of the length-prefixed field at ``at``, or None if it doesn't fit."""
    end = at + 4 + int.from_bytes(data[at : at + 4])
    return end if at + 4 <= len(data) and end <= len(data) else None


def ssh_key_sizes(data: bytes | Decoded) -> list[int]:
    """Sizes at which an SSH key may end that ``data`` begins with.

    A public key is a type and more fields; how many depends on the type.  A private key file has three fields
    about its cipher, the number of keys, so many public keys and one field of private keys.
    """
    if data[: len(_SSH_PRIVATE)] == _SSH_PRIVATE:
        at = len(_SSH_PRIVATE)
        for _ in range(3):
            at = at and _ssh_field(data, at)
        keys = int.from_bytes(data[at : at + 4]) if at else 0
        if not 1 <= keys <= MOST_FIELDS:
            return []
        at += 4
        for _ in range(keys):
            if not data[at + 8 : at + 24].startswith(_SSH_NAMES):
                return []
            at = _ssh_field(data, at)
            if not at:
                return []
        at = _ssh_field(data, at)
        return [at] if at else []
    ends, at = [], 0
    while at is not None and len(ends) < MOST_FIELDS:
        if data[at + 4 : at + 20].startswith(_SSH_NAMES) != (at == 0):
            break  # no key, or the next one begins here
        at = _ssh_field(data, at)
        ends.append(at)
    return [x for x in ends[1:] if x]


def is_der_key(data: bytes) -> bool:
    """Whether all of ``data`` is a DER key."""
    return der_key_size(data) == len(data)


def is_ssh_key(data: bytes) -> bool:
    """Whether all of ``data`` is an SSH key."""
    return len(data) in ssh_key_sizes(data)


def _encoded_keys(text: str, low: int, high: int) -> list[tuple[int, int]]:
    """Limits of the keys in the lines of base64 from ``low`` to ``high``; a key begins and ends with a line."""
    lines = [m.span() for m in _LINE.finditer(text, low, high)]
    code = "".join(text[a:b] for a, b in lines).replace("-", "+").replace("_", "/")
    starts = list(accumulate((b - a for a, b in lines), initial=0))
    line_of_end = {at: k for k, at in enumerate(starts)}
    found, k = [], 0
    while k < len(lines):
        begin, k = k, k + 1
        if _KEY_START.match(text, lines[begin][0]):
            data = Decoded(code, starts[begin])
            for size in [der_key_size(data), *reversed(ssh_key_sizes(data))]:
                last = line_of_end.get(starts[begin] + (size * 4 + 2) // 3) if size else None
                if last:
                    found.append((lines[begin][0], _PADDING.match(text, lines[last - 1][1]).end()))
                    k = last
                    break
    return found


def decode_base64(text: str) -> bytes | None:
    """Standard or URL-safe base64, with or without padding; None if it isn't any."""
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return None


def is_token_header(text: str) -> bool:
    """Whether base64 text decodes to a JSON object that names a signing algorithm."""
    try:
        header = json.loads(decode_base64(text) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_token_header(m[1])]
    for m in _BASE64.finditer(text):
        found += [("encoded_key", a, b) for a, b in _encoded_keys(text, *m.span())]
    for a, b in {m.span() for pattern in (_HEX, _HEX_CODE) for m in pattern.finditer(text)}:
        data = bytes.fromhex(text[a:b]) if (b - a) % 2 == 0 else b""
        if is_der_key(data) or is_ssh_key(data):
            found.append(("encoded_key", a, b))
    return sorted(set(found), key=lambda x: (x[1], _RANK[x[0]], x[2]))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping secrets become one mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for _, a, b in spans:
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), of every row."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x)] for x in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<kind:string,start:int,end:int>>"
    return map_texts(documents.select("doc_id", "text"), schema, run)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced; all other columns and all rows stay."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("text")
        texts = pa.array([redact(x) for x in batch.column(at).to_pylist()], batch.schema.field(at).type)
        return batch.set_column(at, batch.schema.field(at), texts)

    return map_texts(documents, documents.schema, run)
