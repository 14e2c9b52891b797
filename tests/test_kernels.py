import tracemalloc
from fractions import Fraction
from unittest.mock import MagicMock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipworks.kernels import containers, networks, pixels
from clipworks.kernels.layers import Layers, _overlap_add_tiles, _extract_tiles
from tests import naive
from tests.made_up import make_noise_frames, encode_video

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(n=st.integers(1, 5000), n_slots=st.integers(2, 64))
def test_sampling_fills_every_slot_in_order_from_first_to_last_frame(n, n_slots):
    indices = pixels.sample(np.arange(n), n_slots)
    assert (len(indices), indices[0], indices[-1]) == (n_slots, 0, n - 1)
    assert (np.diff(indices) >= 0).all()
    assert len(set(indices)) == min(n, n_slots)


def test_sampling_single_slot_returns_first_frame():
    assert pixels.sample(np.arange(3, 9), 1).tolist() == [3]


@pytest.mark.parametrize(("n_frames", "last"), [(40, 38), (100, 39)])
def test_trimming_excludes_last_declared_frame(n_frames, last):
    video = containers.open_video(encode_video(make_noise_frames(n_frames)))
    assert pixels.trim_frame_indices(video, 1, 40).tolist() == list(range(1, last + 1))


def test_grayscale_of_pure_colours():
    colours = np.array(
        [[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]], np.uint8
    )
    assert pixels.to_gray(colours).tolist() == [29, 150, 76, 255]


@no_deadline
@given(
    height=st.integers(1, 300),
    width=st.integers(1, 300),
    size=st.sampled_from([1, 4, 112, 128, 224]),
)
def test_resize_matches_reference_exactly(height, width, size):
    gray = make_noise_frames(2, height, width)[..., 0].copy()
    gray[1] |= 254
    assert (
        pixels.resize(gray, size)
        == [naive.resize(frame.astype(int), size) for frame in gray]
    ).all()


@pytest.mark.parametrize("piece_bytes", [1, 12 * 20 * 3 * 7, 12 * 20 * 3 * 70])
def test_long_videos_are_decoded_in_chunks(monkeypatch, piece_bytes):
    monkeypatch.setattr(containers, "_INFLATED_BYTES_AT_ONCE", piece_bytes)
    frames = make_noise_frames(70)
    indices = np.array([0, 6, 7, 7, 40, 69, 69])
    video = containers.open_video(encode_video(frames))
    assert video.n_readable == 70
    assert (np.concatenate([chunk for _, chunk in video.frames()]) == frames).all()
    assert (
        np.concatenate([chunk for _, chunk in video.frames(indices)]) == frames[indices]
    ).all()
    assert containers.open_video(encode_video(frames)[:-1]).n_readable == 0


@no_deadline
@given(place=st.integers(0, 99), junk=st.binary(max_size=4), cut=st.integers(0, 130))
def test_corrupted_files_do_not_raise(place, junk, cut):
    valid_content = encode_video(make_noise_frames(4, 2, 3))
    content = (valid_content[:place] + junk + valid_content[place + len(junk) :])[:cut]
    video = containers.open_video(content)
    expected = naive.decode(content)
    assert (video and video.n_readable) == (expected and len(expected.frames))


# The MP4 bytes and the PyAV package below are test doubles; no real codec runs.
MP4 = b"\0\0\0\x0cftypisom\0\0\0\x08moov"


def install_fake_codec(monkeypatch, frames):
    """Mock PyAV to yield ``frames`` (every tenth a keyframe) and then raise, recording the decoded frame indices."""

    def seek(pts, stream):
        container.position = pts // 100 // 10 * 10

    def decode(video):
        start, container.position = container.position, 0
        for t in range(start, len(frames)):
            container.decoded.append(t)
            yield MagicMock(pts=100 * t, **{"to_ndarray.return_value": frames[t]})
        raise EOFError

    av = MagicMock(FFmpegError=EOFError)
    container = av.open.return_value.__enter__.return_value
    timing = {
        "average_rate": Fraction(2997, 100),
        "time_base": Fraction(1, 2997),
        "start_time": None,
    }
    container.streams.video = [
        MagicMock(frames=len(frames) + 2, height=12, width=20, **timing)
    ]
    container.seek, container.decode, container.position, container.decoded = (
        seek,
        decode,
        0,
        [],
    )
    monkeypatch.setattr(containers, "av", av)
    return container


def test_mp4_uses_pyav_and_keeps_frames_before_corruption(monkeypatch):
    frames = make_noise_frames(3)
    monkeypatch.setattr(containers, "av", None)
    assert containers.open_video(MP4) is None and containers.lacks_codec(MP4)

    container = install_fake_codec(monkeypatch, frames)
    video = containers.open_video(MP4)
    assert (video.fps, video.declared_frames, video.n_readable) == (30, 5, 3)
    assert (
        np.concatenate([chunk for _, chunk in video.frames(np.array([0, 2, 2]))])
        == frames[[0, 2, 2]]
    ).all()
    video.encode_gray([pixels.to_gray(frames)], 12, 20)
    assert container.mux.call_count == 4
    container.mux.side_effect = EOFError("no space")
    with pytest.raises(containers.EncodingError, match="no space"):
        video.encode_gray([pixels.to_gray(frames)], 12, 20)


def test_mp4_range_is_decoded_once_from_preceding_keyframe(monkeypatch):
    frames = make_noise_frames(90)
    container = install_fake_codec(monkeypatch, frames)
    video = containers.open_video(MP4)
    assert (
        np.concatenate(
            [
                chunk
                for _, chunk in video.frames(pixels.trim_frame_indices(video, 47, 60))
            ]
        )
        == frames[47:60]
    ).all()
    assert container.decoded == list(range(40, 60))


def test_tiles_are_contiguous_and_overlap_add_is_adjoint_of_extraction():
    rng = np.random.default_rng(2)
    images = rng.random((2, 10, 14, 3))
    gradients = rng.random((2, 2, 3, 6, 6, 3))
    tiles = _extract_tiles(images)
    assert (
        tiles.flags.c_contiguous
        and (tiles[-1] == images[1, 4:, 8:].reshape(36, 3)).all()
    )
    assert (_overlap_add_tiles(gradients)[:, :10, :14] * images).sum() == pytest.approx(
        tiles.ravel() @ gradients.ravel()
    )


def make_random_backbone():
    rng, weights = np.random.default_rng(4), {}
    for layer, (n_in, n_out) in zip(
        networks.BACKBONE_LAYERS, [(3, 24), (24, 32), (32, 8)]
    ):
        weights |= {
            f"{layer}.w": rng.normal(0, 0.2, (n_out, n_in, 3, 3)),
            f"{layer}.b": rng.random(n_out),
        }
    return weights


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_backbone_embeds_clip_within_cache_sized_memory_budget():
    weights = make_random_backbone()
    frames = np.random.default_rng(5).random((33, 1, 16, 16)).repeat(3, axis=1)
    features, peak_bytes = measure_peak_memory(
        lambda: networks.backbone_features(Layers(weights), frames)
    )
    np.testing.assert_allclose(
        features,
        [naive.backbone_forward(weights, frame[0]) for frame in frames],
        atol=1e-10,
    )
    assert peak_bytes < 2 << 20
