"""Snapshots whose rule has no label, texts that look like NULL, and stops while the dictionary is rewritten."""

from __future__ import annotations

import logging
import os

import pytest
from lossledger.plans import  load
from lossledger.sinks.warehouse import Warehouse


LOOKALIKES = ["\\N", "\\\\N", "\\\\\\N", "\\n", "N", "", None, "\\", "x\\N", "\\N\n", '"\\N"', " \\N"]


def test_a_lost_dictionary_is_an_error(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    assert sorted(warehouse.create_missing()) == ["loss_item", "proofs", "summary"]
    assert warehouse.create_missing() == []
    lost = Warehouse(spark, f"{scratch_dir}/other")
    lost._write_metadata("proofs", warehouse.read("proofs").schema)
    with pytest.raises(FileNotFoundError, match="proofs"):
        lost.create_missing()
