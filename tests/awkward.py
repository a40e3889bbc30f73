"""Small edge-case input tables. All data, including the malformed text, is synthetic."""

import datetime
import random

from tests.support import INF, BASE_TIMESTAMP, NAN, write_tables

MAX_INT64 = 2**63 - 1
LARGE_OFFSET = 10**15


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    builders = [
        sensor_samples,
        activity_intervals,
        raw_files,
        fundus_grades,
        catalog_images,
        activation_cells,
        image_features,
        train_runs,
        train_steps,
        image_scores,
        scored_windows,
    ]
    tables = {builder.__name__: builder(rng) for builder in builders}
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _add_duplicates(rows, rng):
    return rows + rng.sample(rows, len(rows) // 10)


def _maybe_corrupt(value, rng, probability=0.02):
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < probability else value


def sensor_samples(rng):
    positions_with_gaps = [pos for pos in range(-70, 900) if pos not in (63, 64, 400)]
    positions_by_recording = {
        (1, 1): {
            "acc": positions_with_gaps,
            "gyro": range(700),
            "ACC": range(900, 950),
        },
        (1, 2): {"acc": range(300)},
        (2, 1): {"gyro": range(260)},
        (3, 1): {"acc": [5], "gyro": [5]},
        (4, 1): {"magnet": range(300)},
        (5, 1): {"acc": range(40), "gyro": range(40)},
        (50, 25): {"acc": range(4500), "gyro": range(4500)},
        (50, 26): {"acc": range(520), "gyro": range(520)},
        (-1, 3): {
            sensor: [*range(200), *range(LARGE_OFFSET, LARGE_OFFSET + 400)]
            for sensor in ("acc", "gyro")
        },
    }
    rows = []
    for (exp_id, user_id), sensors in positions_by_recording.items():
        for sensor, positions in sensors.items():
            for pos in positions:
                is_late = exp_id == 2 or (user_id == 25 and 1000 <= pos < 1300)
                uploaded_at = BASE_TIMESTAMP + datetime.timedelta(
                    days=15 * is_late, seconds=rng.randrange(1000) * (exp_id != 2)
                )
                z = 0.1 if exp_id == 1 else rng.gauss(1000, 0.5)
                x, y = (_maybe_corrupt(rng.gauss(0, 1), rng) for _ in range(2))
                rows.append((exp_id, user_id, sensor, pos, x, y, z, uploaded_at))
    return _add_duplicates(rows, rng)


def activity_intervals(rng):
    intervals = [
        (1, 1, 5, 500, 800),
        (1, 1, 2, -65, 128),
        (1, 1, 2, 128, 192),
        (1, 1, 13, 100, 450),
        (1, 1, 13, 100, 450),
        (1, 1, 0, 120, 125),
        (1, 1, 3, 600, 600),
        (1, 1, 4, 700, 650),
        (1, 2, 1, 0, 250),
        (1, 9, 1, 0, 100),
        (2, 1, 6, 0, 999_999_999),
        (3, 1, 1, 0, 10),
        (4, 1, 1, 0, 300),
        (50, 26, 7, 10, 520),
        (-1, 3, 12, -MAX_INT64, MAX_INT64),
        (-1, 3, 1, LARGE_OFFSET + 10, LARGE_OFFSET + 20),
        *[
            (50, 25, rng.randint(1, 12), start, start + rng.randint(1, 420))
            for start in rng.sample(range(4500), 25)
        ],
    ]
    return [(7 * line_no - 20, *interval) for line_no, interval in enumerate(intervals)]


def raw_files(rng):
    def make_signal(n_lines):
        return "".join(
            f"{rng.gauss(0, 1):.3f} {rng.gauss(0, 1):.2e}\t{line_no}\n"
            for line_no in range(n_lines)
        )

    label_lines = "".join(f"eye{i},{i % 5}\n" for i in range(11))
    contents_by_path = {
        "a/RawData/acc_exp01_user02.txt": make_signal(4200),
        "a/RawData/gyro_exp01_user02.txt": make_signal(300),
        "b/RawData/acc_exp01_user02.txt": make_signal(260),
        "b/RawData/acc_exp62_user02.txt": make_signal(260),
        "b/RawData/gyro_exp100_user00.txt": (
            " 1 +2. -.5e1 9\r\n\r\n \t \nNaN Infinity 1e999\n0x10 1d 1_0\n1,5\n\x0c\n1\r2 ٣ .\n1 2 3\r"
        ),
        "b/RawData/gyro_exp03_user03.txt": "",
        "b/RawData/acc_exp003_user03.txt": "1 2 3\n",
        "b/RawData/acc_exp3_user03.txt": "1 2 3\n",
        "b/RawData/acc_exp1000000000_user03.txt": "1 2 3\n",
        "b/RawData/Acc_exp03_user03.txt": "1 2 3\n",
        "x/b/RawData/acc_exp03_user03.txt": "1 2 3\n",
        "a/RawData/labels.txt": "1 2 3 0 400\r\n\n1 2 1 4000 999999999\n1 2 3\n1 2 3 4 5 6\n1 2 -3 4 5\n01 2 0 9 3",
        "b/RawData/labels.txt": "1 2 2 0 260\n62 2 9 0 255\n1 2 1 0 1234567890\n7 7 1 0 5\nnote to self",
        "c/RawData/labels.txt": "1 1 1 1 1\n",
        "a/activity_labels.txt": "7 WALK extra\n\n  x\tflâner  \r\n3\n",
        "b/activity_labels.txt": "1 SIT\n1 SIT\n",
        "d/activity_labels.txt": " \n",
        "north/labels/train.csv": (
            "\N{BYTE ORDER MARK}Image name,Retinopathy grade\r\n\r\n"
            + label_lines
            + "eye1, +3 \n,\neye2\n"
        ),
        "north/labels/test.csv": (
            '\nnote,"Retinopathy grade",Image name,Image name\n"a,""b""","2","œil, ""1""",x\n'
            ',9,eye1\n,2147483648,eye1\n,2.0, eye1\n \n,-0,""\n,\t1,eye1\n,1,eye1'
        ),
        "north/labels/val.csv": "Image name,Retinopathy grade\neye1,1\n",
        "south/labels/train.csv": "image name,Retinopathy grade\neye1,1\n",
        "south/labels/test.csv": "",
        "west/labels/train.csv": "Image name,Retinopathy grade\n",
        'north/images/test/œil, "1".jpg': "accent",
        "north/images/test/eye1.jpg": "",
        "north/images/test/eye2.JPG": "upper",
        "north/images/test/deep/eye3.jpg": "nested",
        "north/images/test/a+b 100%.jpg": "",
        "central/images/test/p1.jpg": "test one",
        "central/images/test/sub/p2.jpg": "nested",
        "central/images/other/p1.jpg": "other",
        "central/images/train/unlisted.jpg": "",
        **{f"north/images/train/eye{i}.jpg": f"eye {i}" for i in range(1, 11)},
        **{f"central/images/train/p{i}.jpg": f"photo {i}" for i in range(30)},
    }
    return [
        (path, BASE_TIMESTAMP, text.encode()) for path, text in contents_by_path.items()
    ]


def fundus_grades(rng):
    rows = [
        ("train", f"p{rng.randrange(34)}", rng.choice([0, 1, 2, 2, 4, 9, -1, None]))
        for _ in range(75)
    ]
    rows += [("train", "p7", 3)] * 600
    rows += [
        ("train", "P1", 0),
        ("train", "p1 ", 0),
        ("Train", "p1", 0),
        ("other", "p1", 2),
        ("", "", 1),
    ]
    rows += [("test", "p1", 0), ("test", "p2", 0), ("test", "sub/p2", 0)]
    rng.shuffle(rows)
    return [
        (line_no * line_no - 50, *row, rng.choice([None, f"remark {line_no}"]))
        for line_no, row in enumerate(rows)
    ]


def catalog_images(rng):
    shapes = [
        (5, 9, 3),
        (9, 5, 3),
        (2, 2, 3),
        (1, 1, 3),
        (1, 700, 1),
        (300, 1, 1),
        (6, 6, 1),
        (400, 520, 3),
    ]
    rows = [
        (
            dataset,
            split,
            rng.choice([0, 1, 2, 4, 7, None]),
            *shape,
            rng.randbytes(shape[0] * shape[1] * shape[2]),
        )
        for dataset, split in [("eye_survey", "train"), ("eye_mobile", "test")]
        for shape in shapes
    ]
    rows += [("glyphs", "train", 3, 2, 2 + i % 2, 1, None) for i in range(25)]
    rows += [
        ("eye_survey", "test", 0, 4, 4, 3, bytes(48)),
        ("eye_survey", "validation", 1, 4, 4, 3, bytes(47)),
        ("eye_survey", "val", 1, 2, 2, 2, bytes(8)),
        ("eye_mobile", "train", 1, -2, -2, 1, bytes(4)),
        ("eye_mobile", "train", 1, 0, 5, 3, b""),
        ("eye_mobile", "train", 1, 2**31 - 1, 2**31 - 1, 3, bytes(3)),
        ("glyphs", "validation", 1, 2, 2, 1, bytes(4)),
        ("Glyphs", "", 1, 2, 2, 1, bytes(4)),
    ]
    return [(image_id, *row) for image_id, row in enumerate(rows)]


def activation_cells(rng):
    def make_grid(image_id, activation_fn, gradient_fn, height=3, width=4):
        coords = [
            (y, x, channel)
            for y in range(height)
            for x in range(width)
            for channel in range(5)
        ]
        return [
            (image_id, y, x, channel, activation_fn(channel), gradient_fn())
            for y, x, channel in coords
        ]

    def noise(*_):
        return rng.gauss(0, 3)

    rows = (
        make_grid(0, noise, noise)
        + make_grid(1, noise, noise)[:-7]
        + make_grid(4, noise, noise, 1, 2)
        + make_grid(6, noise, noise)[3:]
    )
    rows += make_grid(2, lambda channel: 0.1 * 7**channel, noise) + make_grid(
        3, noise, lambda: -1.0
    )
    rows += (
        make_grid(7, noise, noise)
        + make_grid(8, noise, noise)
        + [(8, 3, 0, 0, 1.0, NAN)]
        + make_grid(999, noise, noise)
    )
    return _add_duplicates(rows, rng)


def image_features(rng):
    rows = []
    for i in range(330):
        grade = rng.choice([0, 0, 0, 0, 2, 2, 4, 5, None])
        features = [
            1.0,
            *(
                _maybe_corrupt(rng.gauss((grade or 0) * (index < 3), 1), rng, 0.001)
                for index in range(31)
            ),
        ]
        split = rng.choice(["train", "train", "val", "test", "Test"])
        rows.append(
            (
                i * 1000 - 7,
                split,
                grade,
                rng.choice([features] * 20 + [None, features[:5]]),
            )
        )
    return rows


def train_runs(rng):
    runs = [
        (1, 1, "binary", "cnn", "a=1,b=x=y,c", 12, 4, 2),
        (2, 1, "grades", "cnn", None, 7, 3, 0),
        (3, 2, "regression", "cnn", "", 20, 1, 1),
        (4, None, "sequence", "gru", "a=2", 12, 0, 1),
        (5, 2, "binary", "cnn", "a=3", 0, -2, -3),
        (6, 3, "binary", "CNN", "a=4", 9, 3, 5),
        (7, 3, "Binary", "cnn", "a=5", 9, 3, 5),
        (8, 4, "binary", "cnn", "a=6", 9, 3, 5),
    ]
    return [(*run, BASE_TIMESTAMP) for run in runs]


def train_steps(rng):
    rows = []
    for run_id in (1, 2, 3, 4, 5, 6, 7, 99):
        for launch_no, last_step in ((0, 3), (1, 13), (2, 8)):
            for step in range(-3, last_step + 1):
                for phase, probability in (("train", 0.8), ("val", 0.4), ("test", 0.1)):
                    for batch_no in (i for i in range(2) if rng.random() < probability):
                        n_examples = 0 if run_id == 5 else 4
                        n_correct = (
                            2 if run_id in (6, 7) else rng.randint(0, n_examples)
                        )
                        loss = _maybe_corrupt(rng.random(), rng, 0.3)
                        rows.append(
                            (
                                run_id,
                                launch_no,
                                step,
                                phase,
                                batch_no,
                                loss,
                                n_correct,
                                n_examples,
                                BASE_TIMESTAMP,
                            )
                        )
    return _add_duplicates(rows, rng)


def image_scores(rng):
    edge_values = [
        -0.0,
        0.0,
        0.5,
        1.5,
        2.5,
        -0.5,
        0.49999999999999994,
        2000.0,
        -2000.0,
        1e30,
    ]
    rows = []
    for run_id, n_outputs in {1: 2, 2: 5, 3: 1, 4: 2, 5: 2, 6: 2, 7: 2, 99: 2}.items():
        for example_id in range(300 if run_id == 1 else 60):
            n_scores = rng.choice([n_outputs] * 12 + [0, 1, 2, 3, 5])
            scores = [
                _maybe_corrupt(rng.choice([*edge_values, rng.gauss(0, 2)]), rng)
                for _ in range(n_scores)
            ]
            label = 1 if run_id == 5 else rng.choice([0, 0, 1, 1, 1, 3, 4, 5, -1, None])
            split = rng.choice(["test", "val", ""])
            rows.append(
                (run_id, example_id, split, label, rng.choice([scores] * 20 + [None]))
            )
    rows.append((8, 1, "test", 1, [-50.0, 50.0]))
    return _add_duplicates(rows, rng)


def scored_windows(rng):
    def make_window(run_id, rec_id, win_id):
        top_classes = [
            3 if rec_id == 2 or t < 40 or t > 200 else rng.choice([3, 3, 3, 11])
            for t in range(250)
        ]
        corruption_rate = 0 if rec_id == 2 else 0.002
        scores = [
            [
                _maybe_corrupt(0.5 * (k in (top, 11)), rng, corruption_rate)
                for k in range(12)
            ]
            for top in top_classes
        ]
        labels = [
            3 if rec_id == 2 else rng.choice([3] * 30 + [0, 5, -1, 12, None])
            for _ in top_classes
        ]
        features = [
            [_maybe_corrupt(rng.random(), rng) for _ in range(6)] for _ in top_classes
        ]
        return [run_id, rec_id, win_id, features, labels, scores]

    rows = [
        make_window(1, 1, win_id)
        for win_id in (-2, -1, 0, 1, 2, 6, 8, 10, 12, 14, 16, 18)
    ]
    rows += [make_window(1, 2, win_id) for win_id in (0, 2, 4)] + [make_window(2, 1, 1)]
    rows[5][3] = None
    rows[6][3].pop()
    rows[7][3][9] = None
    rows[8][3][9].pop()
    rows[8][5][4], rows[8][5][5] = None, [1.0]
    rows[9][4] = None
    rows[10][4].pop()
    rows[11][5] = None
    return [tuple(row) for row in rows + rows[:3]]
