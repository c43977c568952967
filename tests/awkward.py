"""A small edge-case dataset. All of it, including the corrupted text, is synthetic test data.

Keys are skewed: one user and one product account for a third of the rows. Timestamps fall on and around batch,
hour and leap-day boundaries. Vectors and prices are small integers, so ties and exact cancellation are common.
"""

import json
from random import Random

from tests.tables import (
    at,
    make_bid_payload,
    make_event_payload,
    line,
    message,
    tick,
    vec,
)

NAN, INF = float("nan"), float("inf")

USERS = (
    ["uid010000"] * 20
    + [f"uid01{n:04d}" for n in range(1, 36)]
    + ["UID010001", "uid010001 ", "é", "😀", "￮"]
)
PRODUCTS = (
    ["pid00000"] * 8 + [f"pid{n:05d}" for n in range(1, 15)] + ["PID00001", "pid00001 "]
)
WORDS = (
    [f"w{n}" for n in range(12)]
    + ["w0"] * 6
    + ["W1", "", " ", "zero", "anti", "broken", 'q"\\', "😀", None]
)
TAGS = [
    "art",
    "art",
    "beer",
    "Beer",
    " beer",
    "two words",
    "  ",
    "",
    None,
    "ξ",
    "cars",
    "golf",
    "jazz",
]
STATES = ["qa", "qa", "QA", " qa", "zb", "xe", "", None]
BOUNDARY_SECONDS = [
    0,
    10,
    60,
    70,
    130,
    300,
    900,
    1800,
    3590,
    3600,
    3610,
    5400,
    7200,
    7210,
    14_400,
]
STORED_PRICES = [2, 2, 4, 1, 0, -2, None, NAN, INF, 1.9, 2, 3]
BAD_TIMES = [
    "2024-02-30T01:00:00",
    "2024-02-29T24:00:00",
    "2024-02-29T23:59:60",
    "2024-02-29",
    "",
    None,
]
BAD_VECTORS = [
    None,
    [],
    [1.0] * 9,
    [1.0] * 111,
    vec(NAN),
    vec(INF),
    vec(-INF),
    [None] + [1.0] * 9,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "42",
    "[]",
    "{",
    "{}",
    "heartbeat",
    '{"timeStamp":"2024-02-29T23:0',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    directions = [vec(*(rng.randint(-3, 3) for _ in range(4))) for _ in range(12)]
    vectors = [*directions, vec(), [-x for x in directions[0]]]
    user_vectors = {uid: rng.choice(directions[:5]) for uid in USERS}

    def random_time():
        return rng.choice(BOUNDARY_SECONDS) + rng.choice(
            [0, 0, -1e-6, 1e-6, -0.5, -1, 2.25, 9.5]
        )

    def random_delay():
        return rng.choice([0, 0, 0.25, 0.25, 1e-6, 1, -3, -4000, 60, 60.000001, 5000])

    def random_price():
        return rng.choice([1, 1, 2, 2.0, 4.5, 0, -2, 9])

    def to_topic_rows(rows):
        """Build topic rows with some duplicate deliveries and with ids unrelated to arrival order."""
        rows = rows + [
            (arrived + rng.choice([0, 0.1, 4000]), *rest)
            for arrived, *rest in rng.sample(rows, 25)
        ]
        rng.shuffle(rows)
        return [
            (msg_id, at(arrived), *rest) for msg_id, (arrived, *rest) in enumerate(rows)
        ]

    def make_json_feed(make_payload, n_rows, invalid_values):
        rows = [
            ((seconds := random_time()) + random_delay(), make_payload(seconds))
            for _ in range(n_rows)
        ]
        base = json.loads(rows[0][1])
        overrides = {"timeStamp": [*BAD_TIMES, 17], **invalid_values}
        variants = [
            json.dumps({**base, name: value})
            for name, values in overrides.items()
            for value in values
        ]
        variants += [
            json.dumps({key: base[key] for key in base if key != name}) for name in base
        ]
        variants += [
            json.dumps({"more": {"uid": 1}, **dict(reversed(base.items()))}, indent=1),
            f"[{rows[0][1]}]",
        ]
        variants += [rows[0][1] + suffix for suffix in (" x", "{}", "]", "\n")]
        return to_topic_rows(
            rows
            + [(random_time(), payload) for payload in variants + MALFORMED_PAYLOADS]
        )

    def make_message(seconds):
        return message(
            seconds,
            rng.choice(USERS),
            rng.choices(WORDS, k=rng.randint(0, 5)),
            rng.choice(STATES),
        )

    def make_event(seconds):
        scores = [1, 0.5, 0.9, 0.95, 0.95, 0, -1, None]
        candidates = {
            pid: rng.choice(scores)
            for pid in rng.choices(PRODUCTS, k=rng.randint(0, 6))
        }
        return make_event_payload(seconds, rng.choice(USERS), candidates)

    def make_tick():
        seconds, uid = random_time(), rng.choice(USERS)
        user_vec = (
            [20 * x + rng.randint(-4, 4) for x in user_vectors[uid]]
            if uid < "uid010020"
            else user_vectors[uid]
        )
        _, _, timestamp, _, _, vector = tick(
            0, 0, seconds, uid, user_vec if rng.random() < 0.8 else rng.choice(vectors)
        )
        return (
            seconds + random_delay(),
            timestamp,
            uid,
            rng.choice(["0.5", "1e-2", "nan", " 1", "", None]),
            vector,
        )

    def make_win():
        seconds = (
            rng.choice(BOUNDARY_SECONDS)
            - 86_400 * rng.randint(0, 2)
            + rng.choice([0, 0, -10, 1e-6])
        )
        price = rng.choice(
            [random_price(), random_price(), random_price(), None, NAN, INF, 3.25]
        )
        landed = at(seconds + rng.choice([0, 1, 1800, 3600, 100_000]))
        return (
            rng.choice([*PRODUCTS, ""]),
            rng.choice([*USERS, None, ""]),
            price,
            at(seconds),
            landed,
        )

    now = at(0).isoformat()
    ticks = [make_tick() for _ in range(260)]
    ticks += [
        (random_time(), ts, "uid010001", "1", directions[0])
        for ts in [*BAD_TIMES, f"{now}Z", f"{now}.1234567"]
    ]
    ticks += [(random_time(), now, uid, "1", directions[0]) for uid in (None, "")]
    ticks += [(random_time(), now, "uid010002", "1", vector) for vector in BAD_VECTORS]
    ticks += [(9.9, at(9.5).isoformat(" "), "silent", None, vec())]
    ticks += [(1, now, f"twin{n}", "1", directions[1]) for n in range(14)]

    def make_tag_tick(tags):
        timestamp = rng.choice([at(random_time()).isoformat()] * 9 + BAD_TIMES[:2])
        return random_time(), timestamp, rng.choice([*USERS, None, "", "a\n"]), tags

    tag_ticks = to_topic_rows(
        [
            make_tag_tick(None),
            *(
                make_tag_tick(rng.choices(TAGS, k=rng.randint(0, 5)))
                for _ in range(200)
            ),
        ]
    )

    sources = ["a", "a", "A", " a", ""]
    volumes = [3, -4, 2**31 - 1]
    quotes = [
        f"{rng.choice(sources)};x;{random_price()};{rng.choice(volumes)}"
        for _ in range(90)
    ]
    quotes += [
        None,
        "",
        "a;x;1",
        "a;;1.25e1;+2;more;",
        "a;x;nan;1",
        "a;x;1e999;1",
        "a;x;.5;1",
        "a;x;1.;1",
        "a;x; 1;1",
    ]
    quotes += ["a;x;1d;1", "a;x;1;1.0", f"a;x;1;{2**31}", "a;x;1;1\n", "a;x;1;"]

    words = [
        "15 10",
        line("w1", vec(1)[:9]),
        *(line(f"w{n}", vector) for n, vector in enumerate(directions)),
    ]
    words += [
        line("w0", vec(7)),
        f"\t {line('zero', vec())} \r\n",
        line("anti", vectors[-1]),
        line("😀", vec(0, 1e-5)),
    ]
    words += [
        line("broken", vec(NAN)),
        line("wide ", vec(1)),
        "",
        "3 10",
        "big 1e999" + " 0" * 9,
    ]

    txt_lines = [
        line(f"pid{n:05d}", vector)
        for n, vector in enumerate([*directions[:10], directions[0], vec()])
    ]
    txt_lines += [
        line("pid00003", [2 * x for x in directions[1]]) + "\r",
        "pid00004 1 2",
        line("pid00005", vec(NAN)),
        "",
    ]
    csv_lines = [
        line(f"pid{n:05d},a b", directions[(n + n // 3) % 12], ",")
        for n in (0, 1, 2, 3, 4, 13)
    ]
    csv_lines += [
        line("pid00006,", vec(), ","),
        line(",x", vec(1), ","),
        line("pid00007", vec(1), ","),
    ]
    products = [("products.txt", text) for text in txt_lines] + [
        ("products.csv", text) for text in csv_lines
    ]

    ads = [
        " \t".join(rng.choices(WORDS[:-1], k=rng.randint(1, 4)))
        + rng.choice(["", ".", "\n"])
        for _ in range(24)
    ]
    wins = [make_win() for _ in range(300)]
    return {
        "tweet_feed": make_json_feed(
            make_message,
            300,
            {
                "userId": ["", None, 7],
                "state": [7, ["qa"]],
                "tweet": [None, "w1", ["w1", 2], [["w1"]], {}],
            },
        ),
        "bid_feed": make_json_feed(
            lambda seconds: make_bid_payload(
                seconds, rng.choice(PRODUCTS[:-6] + PRODUCTS[-2:]), random_price()
            ),
            150,
            {
                "productId": ["", None, 7],
                "bidPrice": ["4.25", None, True, [2.5], 2.5e-7],
            },
        ),
        "event_feed": make_json_feed(
            make_event,
            200,
            {
                "uid": ["", None, 7],
                "score": [None, 0.95, [0.95], "{}", {"pid00001": "1"}, {"x": True}],
            },
        ),
        "vector_ticks": to_topic_rows(ticks),
        "tag_ticks": tag_ticks + rng.sample(tag_ticks, 20),
        "price_ticks": to_topic_rows([(random_time(), text) for text in quotes]),
        "winning_bids": wins
        + wins[:20]
        + [(*win[:4], at(200_000)) for win in wins[10:30]],
        "user_profiles": [(uid, rng.choice(STATES)) for uid in sorted(set(USERS))[:-6]],
        "bid_prices": [(f"pid{n:05d}", value) for n, value in enumerate(STORED_PRICES)],
        "word_model": list(enumerate(words, 1)),
        "product_model": [
            (n, *row)
            for n, row in enumerate(
                [*products, ("other.txt", line("pid00099", vec(1)))], 1
            )
        ],
        "ad_texts": [
            (n, rng.choice([*PRODUCTS, None, ""]), text)
            for n, text in enumerate([*ads, *ads[:4], None, ""])
        ],
    }
