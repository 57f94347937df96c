"""Files of independent Zstandard frames that end with a table of their places.

The table is a skippable frame in the layout of the public Zstandard seekable format: for each frame
its compressed size, its plain size and the low half of the XXH64 of its content, then the number of
frames, a descriptor byte and a magic number. Any Zstandard tool can still unpack the whole file,
and a reader can fetch single frames.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np
import pyarrow.fs
import xxhash
import zstandard

SKIPPABLE = 0x184D2A5E
HIDDEN = 0x184D2A50
"""Opens another skippable frame, which holds data that is no part of the unpacked file."""
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = np.dtype([("frames", "<u4"), ("descriptor", "u1"), ("magic", "<u4")])


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store that a path or URI names, and the path inside it."""
    return pyarrow.fs.FileSystem.from_uri(path)


class FrameWriter:
    """Writes frames one after another, then the table."""

    def __init__(self, file: BinaryIO, level: int = 1):
        self.file, self.packer, self.entries = file, zstandard.ZstdCompressor(level=level), []

    def write(self, content: bytes) -> int:
        """Append a frame and return its number."""
        packed = self.packer.compress(content)
        self.file.write(packed)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        return len(self.entries) - 1

    def hide(self, content: bytes) -> int:
        """Append content that tools skip when they unpack the file, and return the frame's number.

        To the table the frame is empty, so the content carries a checksum of its own.
        """
        packed = zstandard.ZstdCompressor(level=1, write_checksum=True).compress(content)
        self.file.write(np.array([HIDDEN, len(packed)], "<u4").tobytes() + packed)
        self.entries.append((len(packed) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        return len(self.entries) - 1

    def finish(self) -> None:
        """Append the table. Nothing may be written after it."""
        table = np.array(self.entries, ENTRY).tobytes()
        table += np.array([(len(self.entries), HAS_CHECKSUMS, SEEKABLE)], FOOTER).tobytes()
        self.file.write(np.array([SKIPPABLE, len(table)], "<u4").tobytes() + table)


class FrameReader:
    """Fetches single frames of a file that can seek."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - FOOTER.itemsize)
        footer = np.frombuffer(file.read(FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEKABLE or footer["descriptor"] != HAS_CHECKSUMS:
            raise ValueError("the file has no table of frames with checksums")
        size = int(footer["frames"]) * ENTRY.itemsize
        file.seek(end - FOOTER.itemsize - size)
        self.entries = np.frombuffer(file.read(size), ENTRY)
        self.places = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, frame: int) -> bytes:
        """The content of a frame, checked against its checksum."""
        self.file.seek(int(self.places[frame]))
        content = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.entries["packed"][frame])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged")
        return content

    def hidden(self, frame: int) -> bytes:
        """What :meth:`FrameWriter.hide` put into a frame."""
        self.file.seek(int(self.places[frame]) + 8)
        return zstandard.ZstdDecompressor().decompress(self.file.read(int(self.entries["packed"][frame]) - 8))
