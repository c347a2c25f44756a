"""Published tables, CSV uploads and the dataset registry."""

from __future__ import annotations

import uuid

import pytest

from tessera.sources import registry
from tessera.sources.uploads import publish_upload


@pytest.fixture
def name():
    return f"t{uuid.uuid4().hex}"


def test_uploaded_cells_come_back_as_they_were(spark, name, tmp_path):
    """The cells are made up for this test."""
    (tmp_path / "a.csv").write_bytes('Id,The Name,extra\n007," padded ",x\n,,\n"a,b","say ""hi"" \\ there",y\n"two\r\nlines",\\",z\n'.encode())
    (tmp_path / "b.csv").write_bytes("﻿THE_NAME,i.d.\r\nlast,\"\"\r\n".encode())
    columns = ["id", "the_name"]
    found = publish_upload(spark, str(tmp_path), name, columns)
    expected = [("007", " padded "), (None, None), ("a,b", 'say "hi" \\ there'), ("two\r\nlines", '\\"'), (None, "last")]
    assert found.columns == columns and sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
