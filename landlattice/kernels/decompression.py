"""Decompress losslessly compressed TIFF strips and tiles. Corrupt data raises ValueError or zlib.error."""

from __future__ import annotations

import zlib

import pyarrow as pa

# LZW control codes: clear the table, and end of information.
_CLEAR, _END = 256, 257


def _decompress_lzw(data: bytes, size: int) -> bytes:
    """Decode TIFF 6.0 LZW: 9- to 12-bit codes, MSB first, with the code width increasing one code early."""
    table = [*(bytes([byte]) for byte in range(_CLEAR)), b"", b""]
    out = bytearray()
    previous = b""
    bit_buffer = 0
    bit_count = 0
    code_width = 9
    for byte in data:
        bit_buffer = bit_buffer << 8 | byte
        bit_count = bit_count + 8
        if bit_count < code_width:
            continue
        bit_count -= code_width
        code, bit_buffer = divmod(bit_buffer, 1 << bit_count)
        if code == _END or len(out) >= size:
            break
        if code == _CLEAR:
            del table[_END + 1 :]
        elif previous:
            table.append(
                previous + (table[code] if code < len(table) else previous)[:1]
            )
        if code >= len(table):
            raise ValueError("damaged LZW data")
        previous = table[code]
        code_width = min((len(table) + 1).bit_length(), 12)
        out += previous
    return bytes(out)


def _decompress_packbits(data: bytes, size: int) -> bytes:
    out, offset = bytearray(), 0
    while offset < len(data) and len(out) < size:
        header, offset = data[offset], offset + 1
        if header != 128:
            length, repeats = (header + 1, 1) if header < 128 else (1, 257 - header)
            out += data[offset : offset + length] * repeats
            offset += length
    return bytes(out)


def _decompress_deflate(data: bytes, size: int) -> bytes:
    """Decompress the entire stream regardless of ``size``, because only the trailing checksum detects corruption."""
    return zlib.decompress(data)


def _decompress_zstd(data: bytes, size: int) -> bytes:
    try:
        return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()
    except OSError as error:
        raise ValueError(str(error)) from error


# Decompressors keyed by the value of the TIFF Compression tag.
_DECOMPRESSORS = {
    5: _decompress_lzw,
    8: _decompress_deflate,
    32773: _decompress_packbits,
    32946: _decompress_deflate,
    50000: _decompress_zstd,
}


def decompress(compression: int, data: bytes, size: int) -> bytes:
    """Decompress a block and return its first ``size`` bytes."""
    if compression not in _DECOMPRESSORS:
        raise ValueError(f"compression {compression} is not supported")
    decompressed = _DECOMPRESSORS[compression](data, size)
    if len(decompressed) < size:
        raise ValueError("a block has too few cells")
    return decompressed[:size]
