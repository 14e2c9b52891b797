"""Video decoding and encoding. All container- and codec-specific logic lives in this module."""

from __future__ import annotations

import io
import struct
import sys
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import numpy as np

from clipworks.storage import RandomAccessFile, iter_chunks

try:
    import av
except ImportError:
    av = None

RAW_MAGIC = b"RVID"
RAW_HEADER = struct.Struct("<4s4H")
_RAW_MAX_DECLARED_FRAMES = 0xFFFF
_INFLATED_BYTES_AT_ONCE = 32 << 20
_CODEC_BUFFER_BYTES = 1 << 18
_FRAME_BATCH_SIZE = 32
_UNBOUNDED_END = sys.maxsize
# H.264 settings for cropped videos: the fastest preset, at the encoder's default quality.
_H264_OPTIONS = {"preset": "ultrafast", "crf": "23"}

# File content. Only accessed through len() and slicing, so a file in storage is never fully loaded into memory.
Content = bytes | RandomAccessFile
# The index of the chunk's first frame, and its BGR frames with shape [n, height, width, 3].
_FrameChunk = tuple[int, np.ndarray]


class EncodingError(Exception):
    """Raised when the encoder rejects a video or fails while encoding it."""


class _CorruptStreamError(Exception):
    """Raised when stream corruption invalidates all frames, including those already decoded."""


@dataclass
class Video(ABC):
    """An open video, decoded in chunks so that task memory does not depend on video length."""

    content: Content = field(repr=False)
    fps: int
    declared_frames: int
    height: int
    width: int
    _counted: range = field(default=range(0), init=False, repr=False)
    _kept: list[_FrameChunk] = field(default_factory=list, init=False, repr=False)

    @abstractmethod
    def _decode(self, start: int, stop: int) -> Iterator[_FrameChunk]:
        """Yield the frames with indices in ``[start, stop)`` as chunks, in order."""

    @abstractmethod
    def encode_gray(
        self, chunks: Iterable[np.ndarray], height: int, width: int
    ) -> bytes:
        """Encode grayscale frames using this video's format and frame rate. May raise ``EncodingError``."""

    def readable(self, start: int = 0, stop: int = _UNBOUNDED_END) -> np.ndarray:
        """Return the indices of the decodable frames in ``[start, stop)``, ignoring the declared frame count.

        Decoded frames are cached up to a size limit, so that reading them does not need a second pass.
        """
        cached_chunks, end = [], start
        try:
            for first_index, chunk in self._decode(start, stop) if start < stop else ():
                end = first_index + len(chunk)
                if (end - start) * chunk[0].nbytes <= _INFLATED_BYTES_AT_ONCE:
                    cached_chunks.append((first_index, chunk))
        except _CorruptStreamError:
            return np.arange(0)
        self._counted, self._kept = (
            range(start, start + sum(len(chunk) for _, chunk in cached_chunks)),
            cached_chunks,
        )
        return np.arange(start, end)

    @property
    def n_readable(self) -> int:
        return len(self.readable())

    def frames(
        self, indices: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small batches of frame indices and the corresponding frames.

        ``indices`` must be non-decreasing indices of readable frames and may repeat. Defaults to all readable frames.
        """
        indices = self.readable() if indices is None else indices
        if not len(indices):
            return
        start, last = int(indices[0]), int(indices[-1])
        is_cached = start in self._counted and last in self._counted
        for first_index, chunk in (
            self._kept if is_cached else self._decode(start, last + 1)
        ):
            chunk_indices, indices = np.split(
                indices, [np.searchsorted(indices, first_index + len(chunk))]
            )
            yield from _iter_frame_batches(chunk_indices, first_index, chunk)
            if not len(indices):
                return

    def stream(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all frames like ``frames``, but in a single pass. The video must already be known to be readable."""
        for first_index, chunk in self._decode(0, _UNBOUNDED_END):
            yield from _iter_frame_batches(
                first_index + np.arange(len(chunk)), first_index, chunk
            )


def _iter_frame_batches(
    indices: np.ndarray, offset: int, piece: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(indices), _FRAME_BATCH_SIZE):
        batch_indices = indices[start : start + _FRAME_BATCH_SIZE]
        yield batch_indices, piece[batch_indices - offset]


class RawVideo(Video):
    """A container format that needs no codec.

    The layout is the ASCII magic bytes ``RVID``; fps, frame count, height and width as little-endian uint16;
    and one zlib stream of frames in row-major order. A corrupt or truncated stream has no readable frames.
    """

    @classmethod
    def open(cls, content: Content) -> RawVideo | None:
        header = content[: RAW_HEADER.size]
        if len(header) < RAW_HEADER.size or not header.startswith(RAW_MAGIC):
            return None
        return cls(content, *RAW_HEADER.unpack(header)[1:])

    def _inflate(self, chunk_bytes: int) -> Iterator[bytes]:
        """Yield the decompressed stream in chunks of ``chunk_bytes``. Only the last chunk may be shorter."""
        decompressor = zlib.decompressobj()
        source = iter_chunks(self.content, RAW_HEADER.size)
        unconsumed = b""
        while not decompressor.eof:
            parts, remaining = [], chunk_bytes
            while remaining and not decompressor.eof:
                unconsumed = unconsumed or next(source, b"")
                try:
                    parts.append(decompressor.decompress(unconsumed, remaining))
                except zlib.error as error:
                    raise _CorruptStreamError from error
                if not (unconsumed or parts[-1] or decompressor.eof):
                    raise _CorruptStreamError
                unconsumed = decompressor.unconsumed_tail
                remaining = remaining - len(parts[-1])
            yield b"".join(parts)

    def _decode(self, start: int, stop: int) -> Iterator[_FrameChunk]:
        """Decode ``[start, stop)``, reading to the end of the stream, where the checksum detects any corruption."""
        frame_bytes = self.height * self.width * 3
        first_index = 0
        for chunk in self._inflate(
            max(1, _INFLATED_BYTES_AT_ONCE // frame_bytes) * frame_bytes
        ):
            aligned_bytes = len(chunk) - len(chunk) % frame_bytes
            frames = np.frombuffer(chunk, np.uint8, aligned_bytes).reshape(
                -1, self.height, self.width, 3
            )
            if len(
                selected := frames[
                    max(start - first_index, 0) : max(stop - first_index, 0)
                ]
            ):
                yield max(start, first_index), selected
            first_index += len(frames)

    def encode_gray(
        self, chunks: Iterable[np.ndarray], height: int, width: int
    ) -> bytes:
        compressor = zlib.compressobj(level=1)
        body = []
        n_frames = 0
        for chunk in chunks:
            body.append(compressor.compress(np.repeat(chunk, 3).tobytes()))
            n_frames += len(chunk)
        n_declared = min(n_frames, _RAW_MAX_DECLARED_FRAMES)
        return b"".join(
            [
                RAW_HEADER.pack(RAW_MAGIC, self.fps, n_declared, height, width),
                *body,
                compressor.flush(),
            ]
        )


class _ContentReader(io.RawIOBase):
    def __init__(self, content: Content):
        self._content, self._position = content, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, len(self._content))[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._content[self._position : self._position + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _open_seekable(content: Content) -> io.BufferedReader:
    """Wrap content in a seekable file object, so the decoder reads only the index and the requested frames."""
    return io.BufferedReader(_ContentReader(content), _CODEC_BUFFER_BYTES)


class Mp4Video(Video):
    """An MP4 video. Requires the optional ``av`` package. Frames before the first corrupt one remain readable."""

    @classmethod
    def open(cls, content: Content) -> Mp4Video | None:
        if av is not None and content[4:8] == b"ftyp":
            with suppress(av.FFmpegError, IndexError), av.open(
                _open_seekable(content)
            ) as container:
                track = container.streams.video[0]
                return cls(
                    content,
                    round(track.average_rate or 0),
                    track.frames,
                    track.height,
                    track.width,
                )
        return None

    def _decode(self, start: int, stop: int) -> Iterator[_FrameChunk]:
        """Seek to the keyframe before ``start``, derive its index from its timestamp, and decode up to ``stop``."""
        with suppress(av.FFmpegError), av.open(
            _open_seekable(self.content)
        ) as container:
            track = container.streams.video[0]
            start_pts = track.start_time or 0
            frames_per_tick = (track.average_rate or 0) * track.time_base
            index = None if start and frames_per_tick else 0
            if index is None:
                container.seek(start_pts + int(start / frames_per_tick), stream=track)
            for frame in container.decode(video=0):
                if index is None:
                    index = min(round((frame.pts - start_pts) * frames_per_tick), start)
                if index >= start:
                    yield index, frame.to_ndarray(
                        format="bgr24", width=self.width, height=self.height
                    )[None]
                if (index := index + 1) >= stop:
                    return

    def frames(
        self, indices: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return self.stream() if indices is None else super().frames(indices)

    def encode_gray(
        self, chunks: Iterable[np.ndarray], height: int, width: int
    ) -> bytes:
        encoded = io.BytesIO()
        try:
            with av.open(encoded, "w", format="mp4") as container:
                track = container.add_stream(
                    "libx264", rate=self.fps, options=_H264_OPTIONS
                )
                track.width, track.height, track.pix_fmt = width, height, "gray"
                for frame in (frame for chunk in chunks for frame in chunk):
                    container.mux(
                        track.encode(
                            av.VideoFrame.from_ndarray(
                                np.ascontiguousarray(frame), format="gray"
                            )
                        )
                    )
                container.mux(track.encode())
        except (av.FFmpegError, ValueError) as error:
            raise EncodingError(f"Encoding failed: {error}") from error
        return encoded.getvalue()


def _iter_box_types(content: Content) -> Iterator[bytes]:
    """Yield the type of each top-level MP4 box, reading only the box headers."""
    offset = 0
    while len(header := content[offset : offset + 16]) >= 8:
        yield header[4:8]
        size = int.from_bytes(
            header[8:] if int.from_bytes(header[:4]) == 1 else header[:4]
        )
        offset += size if size >= 8 else len(content)


def lacks_codec(content: Content | None) -> bool:
    """Return whether this is an MP4 file with a ``moov`` box that cannot be opened because ``av`` is not installed."""
    return (
        av is None
        and content is not None
        and content[4:8] == b"ftyp"
        and b"moov" in _iter_box_types(content)
    )


def open_video(content: Content | None) -> Video | None:
    """Open a video, or return None if it lacks a complete header or has a zero height or width."""
    video = content and (RawVideo.open(content) or Mp4Video.open(content))
    return video if video and video.height and video.width else None
