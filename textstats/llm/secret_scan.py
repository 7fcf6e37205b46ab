"""Find credentials in text, confirming encoded keys and tokens by their structure."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.wordhash import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Base64 of a brace or white space starts with one of four letters. Only the first part is consumed, as it may be a word before the token.
SIGNED = re.compile(r"([CDIe](?:(?<=\\[nrt].)|(?<![A-Za-z0-9_-].))[A-Za-z0-9_-]{12,}+)(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
#: Base64 of a DER sequence starts with M, that of an OpenSSH private key with its name.
ENCODED = re.compile(r"(?:(?<=\\[nrt])|(?<![A-Za-z0-9+/]))(?:M[A-Za-z0-9+/]{31,}+|b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]++)")
#: The next line of Base64, after a line end that may be escaped, as in JSON, and indentation.
NEXT_LINE = re.compile(r"[ \t]*+(?:\r?\n|(?:\\++r)?\\++n)(?:[ \t]|\\++t)*+([A-Za-z0-9+/]++)")
#: Hexadecimal digits of a DER sequence, in either case.
HEX_SEQUENCE = re.compile(r"30(?<![0-9a-f]30)(?=[0-9A-Fa-f]{22})")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "openssh_key")
SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None if their lengths don't."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more]), at + more
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def der_size(data: bytes) -> int:
    """Bytes that the outermost value says it takes, its header included; 0 if it isn't a sequence."""
    if len(data) < 6 or data[0] != SEQUENCE:
        return 0
    if data[1] < 0x80:
        return data[1] + 2
    more = data[1] & 0x7F
    return int.from_bytes(data[2 : 2 + more]) + 2 + more if 1 <= more <= 4 else 0


def is_private_key(data: bytes) -> bool:
    """Whether DER data is a private key: PKCS #1 (RSA), PKCS #8, or SEC 1 (elliptic curve)."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    items = der_items(outer[0][1])
    if not items or len(items) < 2 or items[0][0] != INTEGER or items[0][1] not in (b"\0", b"\1"):
        return False
    if items[1][0] == INTEGER:
        return len(items) >= 6 and all(tag == INTEGER for tag, _ in items[:6])
    if items[1][0] == SEQUENCE:
        inner = der_items(items[1][1])
        return bool(inner) and inner[0][0] == OBJECT_ID and len(items) > 2 and items[2][0] == OCTETS
    return items[1][0] == OCTETS and len(items[1][1]) >= 16


def openssh_size(data: bytes) -> int:
    """Bytes that an OpenSSH private key takes, by its nested lengths; 0 if they don't fit."""
    at = len(b"openssh-key-v1\0")
    if data[:at] != b"openssh-key-v1\0":
        return 0
    for part in range(6):  # cipher, key derivation, its options, number of keys, public key, private keys
        if at + 4 > len(data):
            return 0
        size = int.from_bytes(data[at : at + 4])
        at += 4 + (0 if part == 3 else size)
    return at if at <= len(data) else 0


def _decode(text: str) -> bytes:
    """Bytes of unpadded Base64; a last character that is too few for a byte is left out."""
    text = text[: len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _encoded_key(text: str, start: int, end: int) -> int:
    """Where the Base64 private key ends whose first line is ``text[start:end]``; 0 if there is none.

    What follows on the next line may be prose: the key's own length says where it ends.
    """
    openssh = text[start] == "b"
    need = 0 if openssh else der_size(_decode(text[start : start + 32]))
    if not (openssh or need):
        return 0
    lines, held = [(start, end)], end - start
    while (openssh or held * 3 < need * 4) and (m := NEXT_LINE.match(text, lines[-1][1])):
        lines.append(m.span(1))
        held += m.end(1) - m.start(1)
    data = _decode("".join(text[a:b] for a, b in lines))
    size = openssh_size(data) if openssh else need
    if not 0 < size <= len(data) or not (openssh or is_private_key(data[:size])):
        return 0
    left = -(-size // 3) * 4
    for a, b in lines:
        if left <= b - a:
            return a + left
        left -= b - a
    # The last group is padded.
    return b + len(re.compile("={0,2}").match(text, b)[0])


def confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans whose content decodes to a signed token's header or to a private key."""
    done = 0
    for m in SIGNED.finditer(text) if "." in text else ():
        if m.start() < done:
            continue
        try:
            header = json.loads(base64.urlsafe_b64decode(m[1] + "=" * (-len(m[1]) % 4)))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            done = m.end(2)
            yield m.start(), done, "signed_token"
    done = 0
    for m in ENCODED.finditer(text):
        if m.start() >= done and (end := _encoded_key(text, *m.span())):
            done = end
            yield m.start(), end, "openssh_key" if text[m.start()] == "b" else "der_key"
    done = 0
    for m in HEX_SEQUENCE.finditer(text):
        size = der_size(bytes.fromhex(text[m.start() : m.start() + 12])) if m.start() >= done else 0
        end = m.start() + 2 * size
        if 24 <= 2 * size <= len(text) - m.start() and re.fullmatch("[0-9A-Fa-f]+", text[m.start() : end]) and is_private_key(bytes.fromhex(text[m.start() : end])):
            done = end
            yield m.start(), end, "der_key"


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in code points, end exclusive, by start and then kind."""
    found: list[tuple[int, int, str]] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    found += confirmed(text)
    return [(kind, start, end) for start, end, kind in sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """For each document its doc_id and ``spans``: kind, start and end of what looks like a secret.

    Plain patterns find assignments to names like ``password``, access key ids
    and long hexadecimal runs. Base64 and hexadecimal runs are decoded as
    well and reported again where they hold a private key (DER or OpenSSH, by
    its nested lengths) or the header of a signed token; a key's lines may be
    indented or have escaped line ends. Null and empty texts have no spans;
    repeated rows are scanned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, spans array<struct<kind string, start long, end long>>")
