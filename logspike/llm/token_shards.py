"""Read and write binary shards of token sequences in training order, and their manifest.

A shard contains only fixed-length sequences of little-endian token ids. Each slot (a position in
the training order) therefore maps to a known file and offset, so a reader can resume from a slot
number alone. Any file system supported by ``pyarrow.fs`` can be used.
"""

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyarrow import fs

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Layout:
    """Layout of a token stream split into sequences, in an order determined by ``key``.

    The last sequence of the stream is padded with ``end_id``.
    """

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        """Number of sequences, which is also the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """Number of shard files. Only the last may be partially filled."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:06d}.bin"


def create_folder(folder: str) -> None:
    """Create a folder for new shards. Raise ``FileExistsError`` if it is not empty."""
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(folder)
    filesystem.create_dir(path)


def write_file_atomically(
    folder: str, name: str, chunks: Iterable[bytes]
) -> tuple[int, str]:
    """Write to a hidden temporary file, move it into place, and return its size and SHA-256.

    A failed task leaves no visible partial file, and a retry writes the same bytes.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
        size = stream.tell()
    filesystem.move(temp_path, f"{path}/{name}")
    return size, digest.hexdigest()


def write_layout(folder: str, layout: Layout) -> None:
    """Write the manifest, which marks the folder as complete."""
    write_file_atomically(
        folder, _MANIFEST, [json.dumps(asdict(layout), indent=2).encode()]
    )


def read_layout(folder: str) -> Layout:
    """Read the layout from the manifest of a completed shard folder."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{_MANIFEST}") as stream:
        return Layout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``, with one seek and sequential reads."""
    layout, (filesystem, path) = read_layout(folder), _resolve_filesystem(folder)
    first_shard, sequence_offset = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard_id in range(first_shard, layout.shards):
        with filesystem.open_input_file(f"{path}/{shard_name(shard_id)}") as file:
            file.seek(sequence_offset * layout.stride if shard_id == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
