"""Small input tables of edge-case rows. All data, including the corruption, is synthetic."""

import random
import zipfile
from datetime import date, datetime, timedelta

from dumpstage import DEFAULT_TYPE_MAPS
from tests.support import manifest, write_tables, build_zip

PARENTS = {
    "users": {"user_id": "text", "instancecode": "text", "email": "text"},
    "courses": dict.fromkeys(
        "course_id course_name course_category instancecode".split(), "text"
    ),
    "user_assigned_courses": {
        **dict.fromkeys(["instancecode", "user_id", "course_id"], "text"),
        **dict.fromkeys(["assigned_date", "completed_date"], "timestamp"),
    },
}

INSTANCE_CODES = ["A1"] * 6 + ["B2"] * 3 + ["a1", "A1 ", "C3", "", None]

# Includes the start and end of a leap day, and times in New York's DST gap and DST overlap.
TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2022, 12, 27, 8),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 4, 11, 2, 30),
    datetime(2023, 4, 11, 2, 30, 0, 1),
    datetime(2023, 5, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 3),
    datetime(2024, 8, 1),
    datetime(2024, 12, 31, 23),
    datetime(2025, 1, 20),
]


def _generate_feed(rng, n_rows, **column_values):
    rows = []
    for change_id in rng.sample(range(-100_000, 300_000), n_rows):
        changed_at = rng.choice(TIMESTAMPS)
        lag = timedelta(
            seconds=rng.choice([-0.5, 0, 86_400, 86_400.5, 86_401, 4_000_000])
        )
        rows.append(
            {name: rng.choice(values) for name, values in column_values.items()}
            | {
                "change_id": change_id,
                "changed_at": changed_at,
                "extracted_at": changed_at + lag,
            }
            | {"app_version": rng.choice(["v1", "V1", "v2.1", "--", "v3"])}
            | {"instancecode": rng.choice(INSTANCE_CODES)}
        )
    return rows + rng.choices(rows, k=n_rows // 5)


def _generate_feed_tables(rng):
    user_ids = [*map(str, range(14)), "01", "1 ", "", "é", "😀", "\uffff", None]
    course_ids = [*"ABCDEFG", "a", "A ", "NULL", "x|`y`\r\n", None]
    emails = [f"m{n}@post.example" for n in range(150)]
    emails += [" M1@Post.Example ", "n/a", "", "Unknown@post.example", None] * 30
    labels = ["Sales", " sales ", "Plant", "", " ", "unknown", None]
    return {
        "source_users": _generate_feed(
            rng,
            250,
            user_id=user_ids + ["0"] * 10,
            email=emails,
            full_name=["Zoë", "NULL", None],
            department=labels + ["Sales"] * 20,
            manager_id=user_ids,
            is_active=[True] * 8 + [False, None],
            created_at=[*TIMESTAMPS[:6], None],
        ),
        "source_courses": _generate_feed(
            rng,
            70,
            course_id=course_ids,
            course_name=["Fire Drill", "FIRE drill", "Ledger", "", None],
            course_category=labels,
            duration_min=[0, -5, 45, 2**31 - 1, None],
            prerequisite_id=[*course_ids, "missing"],
        ),
        "source_assignments": _generate_feed(
            rng,
            1200,
            user_id=user_ids + ["0"] * 10 + ["stranger"],
            course_id=course_ids + ["A"] * 6 + ["unlisted"],
            assigned_date=[
                *TIMESTAMPS[1::2],
                TIMESTAMPS[2],
                TIMESTAMPS[10],
                TIMESTAMPS[12],
                None,
            ],
            completed_date=[*TIMESTAMPS, datetime(1, 1, 1), datetime(9999, 12, 31)]
            + [None] * 12,
            due_date=[
                date(2025, 1, 1) - timedelta(n)
                for n in (0, 1, 30, 31, 90, 91, 365, 366)
            ]
            + [date(1, 1, 1), None],
            status=[
                "assigned",
                " In Progress ",
                "done",
                "",
                "NULL",
                "\tpaused",
                "\r",
                None,
            ],
            score=[
                0.0,
                100.0,
                55.5,
                1e-7,
                -1.0,
                1e300,
                float("nan"),
                float("inf"),
                None,
            ],
        ),
    }


def _generate_catalog_tables(rng):
    schemas = ["public"] * 6 + [
        "pg_catalog",
        "pg_toast_1",
        "PG_CATALOG",
        "pgxtoast",
        None,
    ]
    tables = [
        {
            "relation_id": relation_id,
            "schema_name": rng.choice(schemas) if relation_id else "public",
            "table_name": rng.choice(["users", "Users", "users ", "courses", ""]),
            "kind": (
                rng.choice(["r", "r", "r", "p", "", "v", "R"]) if relation_id else "r"
            ),
            "partition_bound": (
                rng.choice([None] * 8 + ["", "DEFAULT"]) if relation_id else None
            ),
        }
        for relation_id in range(90)
    ]
    edges = {(rng.randrange(30, 100), rng.randrange(100)) for _ in range(70)}
    edges |= {(200, 0), (200, 240), (205, 205)} | {(n + 1, n) for n in range(200, 240)}
    inherits = [
        {"child_id": child, "parent_id": parent} for child, parent in sorted(edges)
    ]
    return {"catalog_tables": tables, "catalog_inherits": inherits}


def _make_users_dump(body, **extra_columns):
    columns = {
        "User_ID": "INT",
        "instancecode": "varchar",
        "email": "geometry",
        **extra_columns,
    }
    return {"users.json": manifest(**columns), "users.dat": "|".join(columns) + body}


def _make_assignments_dump(body, **extra_columns):
    columns = [*PARENTS["user_assigned_courses"], *extra_columns]
    return {
        "user_assigned_courses.json": manifest(**extra_columns),
        "user_assigned_courses.dat": "|".join(columns) + body,
    }


def _make_dump_files():
    base_dump = _make_users_dump(
        "\n1|A1|a@x|Sales|2\n1|A1|NULL|Plant|0\n02|B2|``|NULL| -1 \n3|NULL|c|`|`|NULL\n",
        department="varchar(5)",
        is_active="tinyint",
    )
    upgraded_dump = _make_users_dump(
        "\r\n1|A1|`NULL`|Plant|oN|ff\r2|B2|`x\r\ny`|Sales|F|00\r\n3|A1|é|`|`|1|",
        org_unit="text",
        is_active="bit",
        avatar="varbinary(max)",
    )
    courses_manifest = manifest(
        duration_min="float", price="decimal(19,4)", description="longtext"
    )
    uncompressed_zip = build_zip(
        _make_users_dump("\n9|A1|intact\n"), zipfile.ZIP_STORED
    )
    malformed_dump = _make_users_dump(
        "\n1|A1\n2|A1|b|x\n3|A1|c|7\n4|A1|d|1|9\n5|`open\n6|A1|e|1\n", n="int"
    )
    assignment_prefix = "A1|1|A|2023-03-12 02:30:00"
    return {
        "drop/shop_v1.zip": base_dump
        | _make_assignments_dump(
            f"\n{assignment_prefix}|NULL\nA1|1|B|2024-02-29|2024-03-01T00:00:00.5"
        ),
        "drop/shop_v1_again.zip": base_dump,
        "drop/shop_V3.1.zip": upgraded_dump
        | _make_assignments_dump(
            f"\n{assignment_prefix}|NULL\n{assignment_prefix}|0001-01-01"
        )
        | {
            "d/": "",
            "d/Courses.json": courses_manifest,
            "NOTES": "x",
            "dbo.users.json": "[]",
        }
        | {
            "d/Courses.dat": " PRICE\t|`course_id`|duration_min\n-1.00005|A|1e2\n.5| b\\ |3.\n"
        },
        "drop/films_v3.zip": _make_assignments_dump(
            "\nB2|2|A|2024-01-01|NULL|0x1\n", stamp="timestamp"
        )
        | {"users.json": "[]", "users.dat": "email\n\nNULL\n", "users.json.bak": "?"}
        | {"certificates.json": manifest(certificate_no="bigint", user_id="varchar")}
        | {"certificates.dat": "dummy|user_id|certificate_no\nx|007|+12\n"},
        "drop/other_v3.zip": _make_assignments_dump(
            "\nB2|2|A|2024-01-01|NULL|2024-01-02", stamp="timestamp"
        ),
        "drop/idle_v10.zip": _make_users_dump("")
        | {"a/users.json": "[]", "a/users.dat": "email\n"},
        "drop/idle_v010.zip": _make_users_dump("", gone="int"),
        "drop/bad_v1.zip": malformed_dump
        | {
            "courses.json": '{"column_name": "a", "column_type": "int"}',
            "courses.dat": "a\n",
        }
        | _make_assignments_dump(
            "\nA1|1|A|2023-02-29|`NULL`\nA1|1|A|2023-02-28|\nA1|1|A|NULL|NULL\n"
        ),
        "drop/bad_v2.zip": _make_users_dump("\n", a="point", b="point", c="line(2)")
        | {"courses.json": "[]", "courses.dat": "course_id|COURSE_ID|extra\n"}
        | {
            "user_assigned_courses.json": '[{column_name: "x", column_type: "int", note: ",]"},]'
        },
        "drop/bad_v5.zip": uncompressed_zip.replace(b"intact", b"broken"),
        "drop/loose_v1.zip": {"audit.json": "", "courses.json": "[]", "courses.dat": ""}
        | {
            "x.dat": "a|b|c|d|e|a|f\n1|1|1|2024-01-01|2024-01-01|NULL|\nshort\n",
            "y.dat": "only",
        }
        | {
            "z.dat": "a|b|c\n1|0|2024-01-01\n9223372036854775808|yes|2024-01-01 10:00:00\n"
        },
        "drop/none_v1.zip": {"readme.txt": "no tables"},
        "drop/cut_v1.zip": build_zip(base_dump)[:40],
        "drop/empty_v1.zip": b"",
        "drop/_hidden_v1.zip": base_dump,
        "drop/shout_v1.ZIP": base_dump,
        "drop/year=2020/shop_v1.zip": base_dump,
        "held/shop.zip": base_dump,
        "clash/a_v1.zip": _make_users_dump("\n", n="int"),
        "clash/b_v1.zip": _make_users_dump("\n", n="text"),
        "clash/c_v1.zip": _make_users_dump("\n", n="blob"),
        "late/shop_v3.zip": _make_users_dump("\n1|A1|new@x|7\n", badge_no="int")
        | _make_assignments_dump("\n"),
        "late/films_v4.zip": _make_users_dump("\n1|A1|stale@x\n")
        | _make_assignments_dump("\nB2|2|C|2024-01-01|NULL"),
    }


def write_edge_case_tables(folder):
    rng = random.Random(7)
    files = [
        {
            "path": path,
            "modified_at": datetime(2024, 1, 1)
            + timedelta(i // 2 * 30) * ("v4" not in path),
            "content": build_zip(content) if isinstance(content, dict) else content,
        }
        for i, (path, content) in enumerate(_make_dump_files().items())
    ]
    return write_tables(
        folder,
        **_generate_feed_tables(rng),
        **_generate_catalog_tables(rng),
        dump_files=files,
        parent_columns=[
            {
                "table_name": table,
                "column_no": column_no,
                "column_name": name,
                "column_type": column_type,
            }
            for table, columns in PARENTS.items()
            for column_no, (name, column_type) in enumerate(columns.items(), 1)
        ][::-1],
        type_maps=[
            {"dialect": dialect, "source_type": source, "target_type": target}
            for dialect, type_map in DEFAULT_TYPE_MAPS.items()
            for source, target in type_map.items()
        ],
        instances=[
            {"instancecode": "A1", "region_name": "North"},
            {
                "instancecode": "B2",
                "region_name": "North",
                "retired_at": datetime(2024, 5, 1),
            },
            {"instancecode": "C3", "region_name": None},
            {"instancecode": "D4", "region_name": "South"},
        ],
        rollouts=[
            {
                "instancecode": code,
                "app_version": version,
                "deployed_at": TIMESTAMPS[timestamp_idx],
            }
            for code, version, timestamp_idx in [
                ("A1", "v1", 2),
                ("A1", "v1", 2),
                ("A1", "v3", 5),
                ("A1", "v2", 5),
                ("A1", "v1", 9),
                ("B2", "v4", 11),
            ]
        ],
    )
