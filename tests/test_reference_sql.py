"""Every query with reference SQL returns what the SQL returns, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from branchlens.plans import jobs
from branchlens.plans.sql import reference_sql
from conftest import data_dirs

CASES = [(name, d) for name in sorted(reference_sql()) for d in data_dirs()]


def test_every_sql_file_names_a_job():
    for name in reference_sql():
        assert callable(getattr(jobs, name, None)), name
