from __future__ import annotations

import pytest


def test_new_namespace_instance_resolves_latest_commit(warehouse):
    for commit_number in range(1, 20):
        warehouse.curated.commit()
        assert warehouse.curated.state().number == commit_number
