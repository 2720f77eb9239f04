"""The command line runs a job end to end."""

from __future__ import annotations

import json
import os

from cartwheel.__main__ import main


def test_quality_from_the_command_line(spark, tmp_dir, capsys):
    folder = os.path.join(tmp_dir, "incoming", "2024")
    os.makedirs(folder)
    # A made-up upload: one valid event and one with a negative revenue.
    events = [
        {"event_id": "a", "user_id": "u", "timestamp": "2024-02-01T00:00:00", "event_type": "search",
         "price": 1.5, "revenue": 0, "device_type": "mobile"},
        {"event_id": "b", "user_id": "u", "timestamp": "2024-02-01T00:00:00", "event_type": "search",
         "price": 1.5, "revenue": -5, "device_type": "mobile"},
    ]
    with open(os.path.join(folder, "batch-1.json"), "w") as out:
        json.dump(events, out, indent=2)
    assert main(["quality", os.path.join(tmp_dir, "incoming")]) == 0
    printed = capsys.readouterr().out
    assert "in_range:revenue" in printed and "false" in printed


def test_new_files_are_loaded_from_the_command_line(spark, tmp_dir, capsys):
    root = os.path.join(tmp_dir, "raw")
    folder = os.path.join(root, "year=2024", "month=02", "day=01", "hour=00")
    os.makedirs(folder)
    with open(os.path.join(folder, "1.json"), "w") as out:
        json.dump({"event_id": "a", "timestamp": "2024-02-01T00:00:00"}, out)  # a made-up event
    assert main(["load-new", root, os.path.join(tmp_dir, "ledger"), os.path.join(tmp_dir, "one")]) == 0
    assert main(["etl", root, os.path.join(tmp_dir, "two"), "--first-date", "2024-02-01", "--last-date", "2024-02-01"]) == 0
    assert capsys.readouterr().out.count("product_metrics") == 2
