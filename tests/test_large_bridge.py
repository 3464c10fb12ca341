"""A bridge too large to broadcast is joined only for the links that need backfilling."""

from crossweave.operators.bridge import Bridge
from crossweave.plans.linking_sql import CROSSWALK_BY_COUNTRY
from crossweave.plans.plants import BRIDGE_KEY, load_targets
from crossweave.plans.resumable import link_resumable_by_country
from crossweave.scratch import measure
from crossweave.settings import BROADCAST_BYTES
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


def test_large_bridge_backfills_same_ids_without_materializing_full_lookup(
    spark, configure, odd_dir, written
):
    platts, gppd = load_targets(spark, odd_dir)
    bridge = Bridge(platts, gppd, BRIDGE_KEY)
    partial_links = [
        registry.rows.where("pos % 3 = 0").select(registry.id)
        for registry in (platts, gppd)
    ]
    links = partial_links[0].unionByName(partial_links[1], allowMissingColumns=True)
    expected = collect_rows(bridge.backfill(links, measure(bridge.offers())))
    written.clear()
    configure(BROADCAST_BYTES, -1)
    assert_rows_equal(bridge.backfill(links), expected)
    assert not any("offered_id" in columns for columns, _ in written)


def test_single_step_runs_do_not_materialize_bridge_lookup(
    spark, configure, odd_dir, written
):
    configure(BROADCAST_BYTES, -1)
    assert_matches_sql(
        link_resumable_by_country(spark, odd_dir), CROSSWALK_BY_COUNTRY, odd_dir
    )
    assert not any("offered_id" in columns for columns, _ in written)
