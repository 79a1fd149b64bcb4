"""Avro datums decoded one byte after the other, for comparison."""


class _Truncated(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    shift = result = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise _Truncated
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise _Truncated


def decode_record(buf: bytes | None, fields: list[tuple[str, str]]) -> tuple | None:
    """Field values of one datum, or None when ``buf`` is null, short, malformed or has trailing bytes."""
    if buf is None:
        return None
    pos, out = 0, []
    try:
        for _, kind in fields:
            if kind == "string":
                n, pos = _varint(buf, pos, 10)
                if n < 0 or pos + n > len(buf):
                    return None
                out.append(bytes(buf[pos:pos + n]).decode("utf-8"))
                pos += n
            elif kind == "int":
                v, pos = _varint(buf, pos, 5)
                if not -(2**31) <= v < 2**31:
                    return None
                out.append(v)
            else:
                v, pos = _varint(buf, pos, 10)
                if not -(2**63) <= v < 2**63:
                    return None
                out.append(v)
    except (_Truncated, UnicodeDecodeError):
        return None
    return tuple(out) if pos == len(buf) else None
