"""End-to-end CLI tests, from loading dumps to querying the warehouse."""

import os
from pathlib import Path

import pytest

from dumpstage import DEFAULT_TYPE_MAPS, LoadRules
from dumpstage.cli import EXIT_REJECTED, EXIT_UNITS_FAILED, main
from dumpstage.storage import folders
from tests.support import manifest, write_files

RULES_ARGS = ["--rules", str(Path(__file__).parents[1] / "examples" / "training.toml")]
VALID_DUMP = {
    "users.json": manifest(home="geography"),
    "users.dat": "user_id|home\n007|here\n8|there",
}


def test_load_archive_query_and_purge(spark, tmp_path, capsys, monkeypatch):
    target = str(tmp_path / "warehouse")
    archive_dir = tmp_path / "archive"
    files = {"lms_v1.zip": VALID_DUMP, "shop_v1.zip": VALID_DUMP}
    load_args = ["load", target, str(write_files(tmp_path / "in", files)), *RULES_ARGS]

    assert main([*load_args, "--archive-to", str(archive_dir)]) == EXIT_UNITS_FAILED
    assert "unknown_type" in capsys.readouterr().out and os.listdir(archive_dir) == [
        "lms_v1.zip"
    ]

    write_files(tmp_path / "in", {"nameless.zip": VALID_DUMP})
    assert main(load_args) == EXIT_REJECTED

    assert main(["sql", target, "SELECT min(user_id) FROM users"]) == 0
    assert "007" in capsys.readouterr().out

    # Each CLI command normally runs in a new process, so reset the set of folders written so far.
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    assert main(["parents", target, "purge", *RULES_ARGS, "--only", "users"]) == 0
    assert "/data/v1_users-" in capsys.readouterr().out
    assert main(["leftovers", target]) == 0
    assert "/data/v1_users-" in capsys.readouterr().out


def test_rules_file_extends_type_maps_and_normalizes_names():
    rules = LoadRules.from_toml("""
        parents.Events = {At = "TIMESTAMP WITHOUT TIME ZONE", amount = "NUMERIC(5,2)"}
        type_maps.mysql = {SERIAL = "int8"}
    """)
    assert rules.parents == {"events": {"at": "timestamp", "amount": "decimal(5,2)"}}
    assert rules.type_maps["mysql"] == {
        **DEFAULT_TYPE_MAPS["mysql"],
        "serial": "bigint",
    }
    with pytest.raises(ValueError, match="parent"):
        LoadRules.from_toml("parent = {}")
