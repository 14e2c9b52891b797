"""A small edge-case dataset for the tests. All data, including the corrupted files, is synthetic."""

import json
import struct
import zlib
from datetime import UTC, datetime, timedelta

import numpy as np

NAN = float("nan")
INF = float("inf")
INT_MAX = 2**31 - 1
SUBSETS = ("train", "val", "test")
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a "quoted", word',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
]
EDGE_CASE_TEXTS += ["null", "NA", "007", "é👋"]

_LAYER_SHAPES = {
    "encoder.conv1": (32, 1, 3, 3),
    "encoder.conv2": (64, 32, 3, 3),
    "encoder.conv3": (128, 64, 3, 3),
    "encoder.out": (100, 128),
    "pool.out": (100, 128),
    "tconv.conv1": (256, 128, 3),
    "tconv.conv2": (256, 256, 3),
    "tconv.out": (100, 256),
    "lstm.input": (1024, 128),
    "lstm.hidden": (1024, 256),
    "lstm.out": (100, 256),
    "image.conv": (2, 1, 3, 3),
    "image.out": (10, 72),
    "start.conv": (2, 1, 3, 3),
    "start.out": (10, 72),
}
_BACKBONE_SHAPES = {
    "backbone.conv1": (24, 3, 3, 3),
    "backbone.conv2": (32, 24, 3, 3),
    "backbone.conv3": (8, 32, 3, 3),
}


def timestamp_at(minutes):
    return datetime(2025, 3, 16, 23, tzinfo=UTC) + timedelta(minutes=minutes)


def make_noise_frames(n, height=12, width=20, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (n, height, width, 3), dtype=np.uint8
    )


def encode_video(frames, fps=25, declared=None, extra=b""):
    n, height, width, _ = frames.shape
    header = b"RVID" + struct.pack(
        "<4H", fps, n if declared is None else declared, height, width
    )
    return header + zlib.compress(frames.tobytes() + extra)


def make_clip_row(path, values):
    return path, list(values.shape), values.astype("<f4").tobytes()


def make_instance(video_id, bbox, split="train"):
    return {"video_id": video_id, "bbox": bbox, "split": split}


def _make_videos():
    valid_videos = {
        f"{n:05d}": encode_video(make_noise_frames(3 + 4 * n, seed=n))
        for n in range(12)
    }
    intact_video = encode_video(make_noise_frames(6))
    edge_cases = {
        "empty": b"",
        "junk0": b"this is not a video file",
        "short": intact_video[:11],
        "cut00": intact_video[:-3],
        "broken": intact_video[:-1] + bytes([intact_video[-1] ^ 1]),
        "trailer": intact_video + b"after the stream",
        "nofps": encode_video(make_noise_frames(6), fps=0),
        "nocount": encode_video(make_noise_frames(6), declared=0),
        "fewer": encode_video(make_noise_frames(6), declared=50, extra=b"half a frame"),
        "more0": encode_video(make_noise_frames(9), declared=4),
        "blank": encode_video(make_noise_frames(0), declared=5),
        "flat0": encode_video(make_noise_frames(2, height=0)),
        "exact": encode_video(make_noise_frames(34)),
        "large": encode_video(make_noise_frames(4, height=130, width=250)),
        "pixel": encode_video(make_noise_frames(5, height=1, width=1)),
        "_unlisted": intact_video,
    }
    return [
        (video_id, timestamp_at(7 * n), content)
        for n, (video_id, content) in enumerate((valid_videos | edge_cases).items())
    ]


def _make_annotations(edge_case_ids):
    valid_instances = [
        make_instance(f"{n:05d}", [n % 3, 1, 17 + n % 4, 11], SUBSETS[n % 3])
        for n in range(12)
    ]
    corrections = [
        make_instance("00001", [3, 2, 9, 8], "test"),
        make_instance("00001", [1, 2, 3], "test"),
        make_instance("00002", [-40, -3, 60, 50], "test"),
        make_instance("00009", [15, 9, 2, 1]),
        make_instance("00010", [1, None, 5, 6], ""),
        make_instance("00011", [-INT_MAX, 0, INT_MAX, 5], "Train"),
        make_instance("large", [10, 0, 163, 128], "test"),
        make_instance("3", [0, 0, 20, 12]),
        make_instance("4", [], None),
        make_instance("42", None),
        make_instance(None, [0, 0, 1, 1]),
        make_instance("123456", [0, 0, 1, 1, 1]),
    ]
    entries = [
        ("a", valid_instances),
        ("b", None),
        ("b", []),
        (None, [make_instance(v, [0, 0, 1, 1]) for v in edge_case_ids]),
    ]
    entries += [
        ("b", [None, *corrections]),
        *((text, [make_instance("00006", [2, 2, 8, 9])]) for text in EDGE_CASE_TEXTS),
    ]
    return [
        (n * 9000 - 9000, gloss, instances)
        for n, (gloss, instances) in enumerate(entries)
    ][::-1]


def _make_clip_index(edge_case_ids):
    rows = [
        (f"{n:05d}", SUBSETS[n % 3], [(2, 10, 5000, 9)[n // 3], n % 2, 45])
        for n in range(12)
    ]
    edge_case_subsets = ["train", "Train", "test ", "", None, "a/b", "é"]
    rows += [
        (video_id, edge_case_subsets[n % 7], [9, 1, 40])
        for n, video_id in enumerate(edge_case_ids)
    ]
    rows += [
        ("42", "val", [-3, -5, INT_MAX]),
        ("3", "val", [2]),
        ("4", "test", []),
        ("123456", "val", [None, 1, 9, 9]),
    ]
    rows += [("nowhere", "test", None), ("backwards", "val", [10, 30, 2])]
    return [(*row, n * 7001) for n, row in enumerate(rows)][::-1]


def _make_manifest(edge_case_ids):
    boxes = [
        "[1, 2, 9, 8]",
        "1,2,9,8",
        "]][ +1 ,02, 20 ,12[",
        "[0, 0, 21, 12]",
        "[5, 5, 5, 9]",
        "[-1, 0, 4, 4]",
    ]
    boxes += [
        "",
        " [1, 2, 3, 4]",
        "[1.0, 2, 3, 4]",
        "[1, 2, 3]",
        "[1, 2, 3, 4,]",
        "[1, 2, 3, 4]\n",
        "[1,\t2, 3, 4]",
    ]
    boxes += [
        f"[{-INT_MAX - 1}, 0, {INT_MAX}, 1]",
        f"[0, 0, {INT_MAX + 1}, 1]",
        "[١, 2, 3, 4]",
        None,
        "[]",
    ]
    rows = [
        ("5", box, SUBSETS[n % 3], "ab"[n % 2], None) for n, box in enumerate(boxes)
    ]
    rows += [
        (video_id, "[0, 0, 1, 1]", "test", "a", "")
        for video_id in [*edge_case_ids, None, "", "42", "7 ", "123456"]
    ]
    rows += [
        (str(n), "[0, 0, 3, 3]", "train", text, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        ("00011", "[0, 0, 3, 3]", split, gloss, None)
        for split in (None, "", "train")
        for gloss in (None, "a")
    ]
    return [(n * 5003, *row) for n, row in enumerate(rows)][::-1]


def _make_inbox():
    entries = [
        {
            "gloss": "a",
            "instances": [
                make_instance(42, [1, 2, 3, 4]),
                None,
                make_instance("7", "[1, 2]"),
                {},
            ],
            "note": {"x": 1},
        },
        None,
        {
            "instances": [
                make_instance("é👋", [1, 2.0]),
                make_instance("8", [1, "2", {"split": "no"}]),
                make_instance("9", []),
            ]
        },
        {"gloss": "b", "instances": "none"},
        {
            "instances": [
                make_instance("10", {"split": "no"}),
                make_instance("11", [1, None]),
                make_instance("12", 7),
            ],
            "gloss": "null",
        },
    ]
    annotation = json.dumps(entries, indent=1)
    index = '{"00001": {"subset": "x"}, "new": {"action": [7, 1], "subset": "val"}, "00001": {"subset": "val", '
    index += '"action": [2, 1, 45]}, "00002": {"action": "unset", "subset": "test"}, "odd": 5, "none": null}'
    header = "video_id,subset,action,class_id,start_frame,end_frame,bbox,tensor_path,file_exists\r\n"
    records = [
        '42,train,"[3, 1, 43]",+3,-1,43,"[ 2,0 ]","a ""b"", c",tRUE',
        "",
        ',,"[]",3.0, 1,99999999999,"[1, x]",,yes',
        ",,,,,,,,",
        '#1,null,[5],0,0,0,"1, 2",back\\slash,False\r',
        '1,val,"[1, 2',
        "1,2,3,4,5,6,7,8",
        "1,2,3,4,5,6,7,8,9,10",
    ]
    bodies = {
        "annotations": [
            annotation,
            annotation,
            annotation[:-2],
            annotation + "]",
            annotation + " x",
            "[],[]",
            "[]",
        ],
        "index": [index, index[:-1], index + "}", "{}", "[]", "{'a': {}}"],
        "missing": ["42\r\n 00004 \n\n\t\n123456\r", "0042\n42\n00008"],
        "vocabulary": [
            '0\ta\r\n\n1\t"b" \n2\t\n\tc\n3\td\te\n1234567890\tf\n-1\tg\n007\tnull\r\r\n4\tNA\r'
        ],
        "manifest": [header + "\n".join(records), header],
    }
    bodies["annotations"].append(json.dumps(entries[0]))
    bodies["index"] += [
        json.dumps({"new": {"subset": subset, "action": [7, 0, 9]}})
        for subset in SUBSETS
    ]
    files = [
        (kind, body) for kind, texts in bodies.items() for body in [*texts, None, ""]
    ]
    return [
        (n * 50, kind, timestamp_at(-(n // 2)), body)
        for n, (kind, body) in enumerate(files)
    ]


def _make_transcode_log():
    rows = [(1, f"{n:05d}", n != 7, None, timestamp_at(20 * n)) for n in range(12)]
    rows += [(2, "00003", False, text, timestamp_at(60)) for text in EDGE_CASE_TEXTS]
    rows += [
        (2, "00004", None, None, None),
        (2, None, False, "x" * 5000, timestamp_at(59.99)),
        (2, "lost0", None, None, None),
    ]
    rows += [
        (3, "00005", True, "a warning", timestamp_at(0)),
        (3, None, True, None, timestamp_at(1)),
        (3, "5", True, None, timestamp_at(2)),
    ]
    rows = [(n, *row) for n, row in enumerate(rows)]
    return rows[::-1] + rows[::3]


def _make_stored_clips(rng):
    small_clips = {
        f"clips/{SUBSETS[n % 3]}/{n:05d}.pt": rng.random((3 + n % 2, 9, 6 + n % 3))
        for n in range(9)
    }
    base_clip = rng.random((32, 16, 16))
    edge_cases = {
        "clips/train/00009.pt": base_clip * 255,
        "clips/train/00001.pt": base_clip,
        "clips/val/00010.pt": np.where(base_clip > 0.99, NAN, base_clip),
        "clips/test/00011.pt": rng.random((2, 3, 8)),
        "clips/Train/junk0.pt": base_clip[:1],
        "frozen": base_clip[:1].repeat(32, axis=0),
        "infinite": np.full((1, 4, 4), -INF),
    }
    unreadable = [
        (None, b"1234"),
        ([1, 1, 1], None),
        ([1, 1], b"1234"),
        ([1, None, 1], b"1234"),
        ([0, 4, 4], b""),
    ]
    unreadable += [
        ([-1, -1, 1], b"1234"),
        ([1, 1, 1], b"12345"),
        ([INT_MAX] * 3, b"1234"),
    ]
    clips = [
        make_clip_row(path, values)
        for path, values in (small_clips | edge_cases).items()
    ]
    return clips + [(f"unreadable{n}", *row) for n, row in enumerate(unreadable)]


def _make_frame_features(rng):
    def make_vector():
        return rng.normal(size=128).astype(np.float32).tolist()

    frame_indices = {f"{n:05d}": range(1 + 3 * n) for n in range(12)} | {
        "gaps": [-600, -1, 0, 511, 512, 1100, 9000, 9001]
    }
    rows = [
        (video_id, t, make_vector())
        for video_id, indices in frame_indices.items()
        for t in indices
    ]
    invalid_vectors = [
        None,
        [],
        make_vector()[1:],
        [*make_vector(), 0.0],
        *([bad, *make_vector()[1:]] for bad in (None, NAN, INF, -INF)),
    ]
    rows += [
        (video_id, 20 + t, vector)
        for video_id in ("00001", "hollow")
        for t, vector in enumerate(invalid_vectors)
    ]
    return [rows[n] for n in rng.permutation(len(rows))] + rows[::5]


def _make_logit_log(rng):
    epoch_keys = [
        (1, 1, "train"),
        (1, 1, "val"),
        (1, 2, "train"),
        (1, 2, "val"),
        (1, 3, "train"),
    ]
    epoch_keys += [(2, 1, "val"), (3, 1, "dev")]
    rows = [
        (
            *key,
            n,
            None,
            int(rng.integers(3)),
            rng.integers(-2, 3, 3).astype(float).tolist(),
            timestamp_at(3 * n),
        )
        for key in epoch_keys
        for n in range(11)
    ]
    edge_cases = [
        (0, [3e38, -3e38]),
        (1, [1e4, -1e4]),
        (1, [-0.0, 0.0]),
        (0, []),
        (0, None),
    ]
    edge_cases += [(None, [1.0]), (-1, [1.0]), (1, [1.0])]
    edge_cases += [(0, [1.0, bad]) for bad in (None, NAN, INF, -INF)]
    rows += [
        (4, 1 + n // 3, "val", n, "00001", label, logits, timestamp_at(10 * n))
        for n, (label, logits) in enumerate(edge_cases)
    ]
    return rows + rows[::4]


def _make_hand_images(rng):
    def make_image():
        return (rng.random(784) * (rng.random(784) < 0.2)).tolist()

    rows = [
        (split, make_image(), int(rng.integers(10)))
        for split in ["train"] * 37 + ["dev"] * 6 + ["test", None]
    ]
    rows += [
        ("train", [0.0] * 784, 3),
        ("dev", make_image(), None),
        ("train", make_image(), 10),
        ("test", make_image(), -1),
    ]
    rows += [
        ("broken", pixels, 1)
        for pixels in (
            None,
            [],
            make_image()[1:],
            [None] * 784,
            [NAN, *make_image()[1:]],
        )
    ]
    return [
        ((n * 2654435761) % 2**32 * 2**20 - 2**50, *row) for n, row in enumerate(rows)
    ]


def model_weights(rng, layer_shapes=_LAYER_SHAPES):
    rows = []
    for layer, shape in layer_shapes.items():
        rows.append(
            (
                f"{layer}.w",
                shape,
                rng.normal(0, np.prod(shape[1:]) ** -0.5, np.prod(shape)),
            )
        )
        rows.append((f"{layer}.b", shape[:1], rng.normal(0, 0.1, shape[0])))
    return rows


def make_edge_case_tables():
    rng = np.random.default_rng(0)
    videos = _make_videos()
    edge_case_ids = [video_id for video_id, _, _ in videos[12:-1]]
    vocabulary_lines = [
        (0, "a"),
        (1, "b"),
        (2, "a"),
        (1, "NA"),
        (3, "b"),
        (0, "b"),
        (None, "null"),
        (3, None),
        (4, "no"),
    ]
    return {
        "videos": videos,
        "annotations": _make_annotations(edge_case_ids),
        "clip_index": _make_clip_index(edge_case_ids),
        "manifest_rows": _make_manifest(edge_case_ids),
        "vocabulary": [
            (n, *line)
            for n, line in enumerate(
                [*vocabulary_lines, *enumerate(EDGE_CASE_TEXTS[1:7], start=10)]
            )
        ][::-1],
        "inbox_files": _make_inbox(),
        "transcode_log": _make_transcode_log(),
        "stored_clips": _make_stored_clips(rng),
        "frame_features": _make_frame_features(rng),
        "logit_log": _make_logit_log(rng),
        "hand_images": _make_hand_images(rng),
        "model_weights": model_weights(rng),
        "backbone_weights": model_weights(rng, _BACKBONE_SHAPES),
    }
