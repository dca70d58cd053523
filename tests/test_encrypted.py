"""Test loading encrypted dumps. All keys and tampered files are synthetic."""

import io
import zipfile
from pathlib import Path

import pytest

from dumpstage import LoadRefused, LoadRules
from dumpstage.operators.delivery import open_delivery
from dumpstage.operators.loads import ingest_encrypted
from dumpstage.sources.encrypted import make_decryptor, encrypt, list_encrypted
from tests.support import assert_rows_equal, get_executed_plan, write_files, build_zip

KEY = b"made-up-test-key"
RULES = LoadRules({"t": {"code": "text"}})
CODES = [f"hidden {number}" for number in range(20_000)]
PLAINTEXT_ZIP = build_zip(
    {"t.json": "[]", "t.dat": "\n".join(["code", *CODES])}, zipfile.ZIP_STORED
)


def encrypt_to_header_and_frames(plaintext=PLAINTEXT_ZIP, frame_bytes=1_000):
    ciphertext = io.BytesIO()
    encrypt(io.BytesIO(plaintext), ciphertext, KEY, frame_bytes)
    ciphertext.seek(0)
    return [ciphertext.read(28), *iter(lambda: ciphertext.read(frame_bytes + 28), b"")]


@pytest.fixture
def folder(tmp_path):
    parts = encrypt_to_header_and_frames()
    files = {
        "intact": parts,
        "cut-in-a-frame": [*parts[:-1], parts[-1][:-1]],
        "cut-between-frames": parts[:-1],
        "frame-dropped": parts[:100] + parts[101:],
        "reordered": [*parts[:100], parts[101], parts[100], *parts[102:]],
        "foreign-frame": [
            *parts[:100],
            encrypt_to_header_and_frames()[100],
            *parts[101:],
        ],
    }
    files = {f"{app}_v1.zip.aes": b"".join(parts) for app, parts in files.items()}
    return write_files(tmp_path / "in", files | {"clear_v1.zip": PLAINTEXT_ZIP})


def test_loads_only_authenticated_dumps(warehouse, folder):
    report = ingest_encrypted(folder, warehouse, RULES, KEY).report
    expected = [
        ("intact", "loaded"),
        ("reordered", "damaged"),
        ("foreign-frame", "damaged"),
    ]
    for app in ("cut-in-a-frame", "cut-between-frames", "frame-dropped"):
        expected.append((app, "unreadable"))
    assert_rows_equal(report.select("app", "status"), expected)
    with pytest.raises(LoadRefused):
        ingest_encrypted(folder, warehouse, RULES, KEY[::-1])
    assert_rows_equal(warehouse.table("t"), zip(CODES))


@pytest.mark.parametrize("size", [0, 1, 999, 1_000, 3_000, 3_001])
def test_decrypts_any_length_after_seek(size):
    plaintext = make_decryptor(KEY)(
        io.BytesIO(b"".join(encrypt_to_header_and_frames(PLAINTEXT_ZIP[:size])))
    )
    assert (
        plaintext.seek(size // 2) == size // 2
        and plaintext.read() == PLAINTEXT_ZIP[size // 2 : size]
    )


def test_frame_uses_standard_aes_gcm(spark):
    header, first_frame, *_ = encrypt_to_header_and_frames()
    sql_args = f"X'{first_frame.hex()}', X'{KEY.hex()}', 'GCM', 'DEFAULT', X'{(header + bytes(9)).hex()}'"
    assert (
        spark.sql(f"SELECT aes_decrypt({sql_args})").first()[0] == PLAINTEXT_ZIP[:1_000]
    )


def test_plaintext_and_key_do_not_leak_from_tasks(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    zips_before = set(checkpoint_dir.rglob("*.zip"))
    delivery = open_delivery(list_encrypted(spark, folder), RULES, make_decryptor(KEY))
    rows_df = delivery.rows(delivery.sound(), RULES.parents["t"])
    plan = get_executed_plan(rows_df)
    assert (
        KEY.hex() not in plan.lower()
        and "Exchange" not in plan[: plan.rindex("MapInArrow")]
    )
    assert set(checkpoint_dir.rglob("*.zip")) == zips_before
