"""Warehouse updates and the copy in a relational database."""

from __future__ import annotations

import uuid

import pytest
from marquee.session import exists
from marquee.sources import warehouse
from marquee.sources.star import read_star
from marquee.sources.text_export import split_lines


def test_only_one_load_has_a_folder(spark, odd, scratch):
    star, target = read_star(spark, odd), f"{scratch}/warehouse"
    stopped = warehouse.claimed(spark, target)
    stopped.__enter__()  # a load that is running, or was killed
    with pytest.raises(warehouse.LoadRefused):
        warehouse.load_warehouse(spark, star, target)
    assert warehouse.completed_tables(spark, target) == []
    audit = warehouse.resume_warehouse_load(spark, star, target).first()
    assert audit.movie_rows == star.movie.count() and not exists(spark, f"{target}/{warehouse.CLAIM}")
    with pytest.raises(warehouse.LoadRefused):
        warehouse.load_warehouse(spark, star, target)
    assert not exists(spark, f"{target}/{warehouse.CLAIM}")
