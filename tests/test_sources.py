"""Landed payload text, listings and registry CSV layouts, built here."""

from __future__ import annotations

import json

from airq.schema import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from airq.sources.registry_files import read_registry_files, write_registry_csv


def _element(i, device="dev1"):
    return {"cloud_account_id": "acc", "cloud_device_id": device, "model": "8143",
            "serial": "81430000001", "timestamp": f"2024-01-01 00:{i:02d}:00",
            "is_indoor": False, "is_public": True, "mcpm2x5": float(i)}


def test_registry_csv_layouts_bind_by_header(spark, tmp_path):
    rows = [("d1", "a1", 81430000001, "Town", "Land", 'Roof, "North" ñ', "ld_roof_False", "x@y", False),
            ("d2", "a2", 81430000002, "Ville", "Pays", "Şehir (Doğu)", "pa_s_True", "p@q", True),
            ("d3", "a3", None, None, "Land", "Plain", "ld_plain_True", "x@y", None)]
    reg = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    old = [c for c in REGISTRY_COLUMNS if c != "is_indoor"]
    write_registry_csv(reg.where("cloud_device_id = 'd1'"), str(tmp_path / "r" / "old"), old[::-1])
    write_registry_csv(reg.where("cloud_device_id <> 'd1'"), str(tmp_path / "r" / "new"),
                       REGISTRY_COLUMNS[3:] + REGISTRY_COLUMNS[:3])
    back = {r["cloud_device_id"]: r for r in read_registry_files(spark, str(tmp_path / "r")).collect()}
    assert back["d1"]["friendly_name"] == 'Roof, "North" ñ' and back["d1"]["is_indoor"] is None
    assert back["d1"]["serial_number"] == 81430000001
    assert back["d2"]["friendly_name"] == "Şehir (Doğu)" and back["d2"]["is_indoor"] is True
    assert back["d3"]["serial_number"] is None and back["d3"]["city"] is None
