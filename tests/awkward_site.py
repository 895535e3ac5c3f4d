"""A small edge-case dataset with hot keys, duplicates, nulls, ties and malformed text.

All data here, including the corrupted lines, is synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.support import write_site

HOT_USER = 7
USER_IDS = [-1, *range(1, 70), 2**40]
ACTIVE_IDS = [*USER_IDS, 900, 901]
BADGE_NAMES = [
    *("Asker", "Helper", "Sage", "Revised", "Dropped", "Dud", "No Type", "Café, Ltd"),
    *("helper", " Sage\t", "No\N{NO-BREAK SPACE}Type", "CAFÉ, Ltd", "Unlisted", ""),
]
CATALOG = [
    (1, "Asker", 0, 1),
    (2, "Helper", 1, 2),
    (3, "Sage", 2, 3),
    (4, "Revised", 0, 1),
    (5, "Dropped", 0, 3),
    (6, "Dud", 1, -1),
    (7, "No Type", None, 1),
    (8, "Café, Ltd", 0, 2),
    (9, None, 0, 3),
    (10, "Revised", 0, 3),
    (11, "Dropped", 0, None),
    (12, "Never Won", 1, 4),
    (13, "S a g e", 1, 0),
]
INVALID_NUMBERS = [
    "",
    "n/a",
    "12.5",
    " 7",
    "+3",
    "1e3",
    "9" * 23,
    "٣",
    "-",
    "7\r",
    str(2**63),
]
TIMESTAMP_STRINGS = [
    *("2024-03-10T01:30:00.000", "2024-03-10T02:30:00.001", "2024-11-03T01:30:59.999"),
    *("2023-02-29T00:00:00.000", "2024-01-01T24:00:00.000", "2024-01-01T00:00:60.000"),
    *("2024-01-01 00:00:00.000", "2024-01-01T00:00:00", "2024-01-01T00:00:00.000Z"),
    *("0000-01-01T00:00:00.000", "1500-01-01T00:00:00.000"),
]
MALFORMED_LINES = [
    '\N{BYTE ORDER MARK}<?xml version="1.0" encoding="utf-8"?>',
    "<rows>",
    "",
    "<row>",
    "<row >",
    '<ROW Id="1" OwnerUserId="1" UserId="1" Name="Asker" />',
    '<row Id="2" OwnerUserId="2" UserId="2" Name="Asker" Body="cut > off',
    '<row Body="cut off <row Id="3" OwnerUserId="3" UserId="3" Name="Sage" />',
]


def write_edge_case_site(output_dir, seed=1):
    """Generate all tables and write them to a directory."""
    generator = _SiteDataGenerator(seed)
    return write_site(
        output_dir,
        forum_users=generator.users(),
        forum_posts=generator.posts(),
        badge_awards=generator.awards(),
        badge_catalog=CATALOG,
        user_updates=generator.updates(),
        user_reviews=generator.reviews(),
        users_dump=generator.users_dump(),
        posts_dump=generator.posts_dump(),
        badges_dump=generator.badges_dump(),
        catalog_dump=generator.catalog_dump(),
        stage_exports=generator.stage_exports(),
    )


class _SiteDataGenerator(random.Random):
    def or_null(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def user(self):
        return HOT_USER if self.random() < 1 / 3 else self.choice(ACTIVE_IDS)

    def measure(self):
        return self.choice([0, 1, 2, 3, -7, self.randrange(40), self.randrange(9000)])

    def measures(self):
        return [self.or_null(self.measure(), 0.03) for _ in range(3)]

    def moment(self, start=datetime(2024, 1, 1), days=420):
        return start + timedelta(hours=12 * self.randrange(2 * days))

    def arrival(self, event_time):
        week = timedelta(hours=168)
        return event_time + self.choice(
            [week / 99, week, week + timedelta(microseconds=1)]
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def users(self):
        signup_times = [
            datetime(1999, 5, 5),
            *(self.moment(datetime(2023, 10, 1)) for _ in USER_IDS),
        ]
        return [
            (
                user_id,
                *self.measures(),
                self.or_null(joined_at),
                self.or_null(f" ü{user_id}"),
                None,
            )
            for user_id, joined_at in zip(USER_IDS, signup_times)
        ]

    def posts(self):
        rows = []
        for post_id in range(500):
            event_time = self.moment()
            fields = (
                self.user(),
                self.randrange(1, 4),
                self.randrange(-2, 3),
                event_time,
            )
            rows.append(
                (post_id, *map(self.or_null, fields), self.arrival(event_time), "a\nb")
            )
        return self.with_copies(rows)

    def awards(self):
        rows = []
        for award_id in range(2**33, 2**33 + 700):
            event_time = self.moment()
            fields = (self.user(), self.choice(BADGE_NAMES), event_time)
            rows.append(
                (award_id, *map(self.or_null, fields), self.arrival(event_time))
            )
        return self.with_copies(rows)

    def updates(self):
        rows = []
        for update_id in range(150):
            updated_at = self.moment(datetime(2025, 1, 1), days=2)
            timestamps = updated_at, self.moment(updated_at, days=70)
            rows.append(
                (
                    update_id,
                    self.user(),
                    *self.measures(),
                    self.random() < 0.15,
                    *timestamps,
                )
            )
        return self.with_copies(rows)

    def reviews(self):
        verdicts = ["Good", "Good", "Bad", "Bad", "good", "Unsure", None]
        return [
            (review_id, self.user(), self.choice(verdicts), self.moment(days=1))
            for review_id in range(200)
        ]

    def number_text(self, number):
        if self.random() < 0.03:
            return self.choice(INVALID_NUMBERS)
        return f"{number:025d}" if self.random() < 0.05 else str(number)

    def record(self, **attributes):
        pairs = [
            (name, value if isinstance(value, str) else self.number_text(value))
            for name, value in attributes.items()
            if self.random() > 0.03
        ]
        extra_pairs = [
            ("AccountId", "5"),
            ("id", "6"),
            ("Id", "8"),
            ("LastOwnerUserId", "9"),
        ]
        extra_pairs.append(("Body", "a /> b\rc &quot; Id=&quot;4&quot; 🧭"))
        pairs += [pair for pair in extra_pairs if self.random() < 0.1]
        self.shuffle(pairs)
        body = "".join(
            self.choice(" \t") + f'{name}="{value}"' for name, value in pairs
        )
        return f"<row{body}{self.choice([' />', '/>', '>'])}"

    def dump(self, records):
        lines = list(MALFORMED_LINES)
        for record in records:
            random_value = self.random()
            if random_value < 0.05:
                lines.append(record[: self.randrange(len(record))])
            elif random_value < 0.15:
                lines[-1] += record
            else:
                lines.append(f"  {record}" + self.choice(["", "\r"]))
        file_names = ["a.xml", "_b c+d%20é=.xml", "sub/0001", ""]
        return [
            (line_id, self.choice(file_names), line)
            for line_id, line in enumerate(lines)
        ]

    def users_dump(self):
        attribute_names = ("Reputation", "UpVotes", "DownVotes")
        records = [
            self.record(
                Id=user_id, **{name: self.measure() for name in attribute_names}
            )
            for user_id in [HOT_USER, *USER_IDS, *USER_IDS[:9]]
        ]
        return self.dump(self.with_copies(records))

    def posts_dump(self):
        records = [
            self.record(
                Id=post_id % 340,
                OwnerUserId=self.user(),
                PostTypeId=self.choice([1, 2, 2, 3]),
                ParentId=self.randrange(60),
                Score=self.choice([-(2**63), -1, 0, 0, 5]),
                CreationDate=self.choice(TIMESTAMP_STRINGS),
                Title=self.choice(
                    ["", "a &amp;lt; b &lt;&gt;&#xA;&#xa;&#xD;&#x9;&apos;&AMP; &"]
                ),
            )
            for post_id in range(400)
        ]
        records.append(self.record(Id=999, Body="x/> " * 50_000, OwnerUserId=1))
        return self.dump(self.with_copies(records))

    def badges_dump(self):
        records = [
            self.record(Id=award_id, UserId=self.user(), Name=self.choice(BADGE_NAMES))
            for award_id in range(500)
        ]
        return self.dump(self.with_copies(records))

    def catalog_dump(self):
        entries = [entry for entry in CATALOG if None not in entry] + [
            (10, "Revised", 1, 2)
        ]
        attribute_names = ("Id", "Name", "Type", "Colour")
        return self.dump(
            [self.record(**dict(zip(attribute_names, entry))) for entry in entries]
        )

    def stage_lines(self, user_id):
        def quote(number):
            return (
                f'"{self.number_text(number)}"'
                if self.random() < 0.3
                else f'"{number}"'
            )

        is_stale = self.random() < 0.2
        reputation = self.measure()
        post_count = user_id % 4 + is_stale
        formatter = self.choice([quote, quote, str])
        tiers = f"Bronze={formatter(user_id % 9)} Silver={formatter(int(is_stale))} Gold={formatter(user_id % 3)}"
        tiers = f"Questions={{{tiers}}} Answers={{{tiers}}}"
        metrics = (
            f'Reputation={quote(reputation)} UpVotes="{self.measure()}" DownVotes="3"'
        )
        posts = f"PostCount={quote(post_count)}"
        ratio = f'PostRatio="{abs(reputation) // max(post_count, 1)}"'
        key = self.choice(
            [f"UserId={quote(user_id)}"] * 30 + ["UserId=BASECASE", 'UserId=""']
        )
        return {
            "tier_counts": f"({key},{tiers})",
            "post_counts": f"({key},{posts})",
            "user_badges": f"({key},({metrics},{tiers}))",
            "user_badges_posts": f"({key},(({metrics} {tiers},{posts}))",
            "profiles": f"({key},{metrics} {tiers} {posts} {ratio})",
        }

    def stage_exports(self):
        rows = []
        for user_id in self.with_copies(USER_IDS):
            for layout, line in self.stage_lines(user_id).items():
                corrupted_lines = [
                    line[:-9],
                    f"{line}\r",
                    f" {line}",
                    "",
                    line.replace('Gold="', "Gold="),
                ]
                rows.append(
                    (len(rows), layout, self.choice([line] * 30 + corrupted_lines))
                )
        return rows
