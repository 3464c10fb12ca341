"""Every job with an exact result matches its SQL or brute-force reference on edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from crossweave.plans import (
    audits,
    audits_sql,
    estimates,
    incremental,
    incremental_sql,
    intake,
    learned,
    linking_sql,
    profiling,
    profiling_sql,
    resumable,
    steps,
    steps_sql,
    stewardship,
    stewardship_sql,
    variants,
    variants_sql,
)
from crossweave.sources.tables import InputError
from crossweave.streaming import deliveries, feeds, feeds_sql
from tests.brute_force import Expected
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.conftest import CLUSTER_LIKE_CONF

SQL_VERIFIED_JOBS = {
    audits.ambiguous_links: audits_sql.AMBIGUOUS_LINKS,
    audits.bridge_conflicts: audits_sql.BRIDGE_CONFLICTS,
    audits.capacity_reconciliation: audits_sql.CAPACITY_COMPARISON,
    audits.coverage_rollup: audits_sql.COVERAGE,
    audits.crosswalk_accuracy: audits_sql.CROSSWALK_ACCURACY,
    audits.link_provenance: audits_sql.LINK_PROVENANCE,
    audits.unlinked_targets: audits_sql.UNLINKED_TARGETS,
    audits.unmatched_units: audits_sql.UNMATCHED_UNITS,
    feeds.stream_crosswalk_upsert: incremental_sql.MERGED_CROSSWALK,
    feeds.stream_daily_unmatched: feeds_sql.DAILY_UNMATCHED,
    feeds.stream_link_arrivals: feeds_sql.ARRIVAL_LINKS,
    feeds.stream_pair_units_with_plants: feeds_sql.UNIT_PLANT_PAIRS,
    incremental.crosswalk_history: incremental_sql.CROSSWALK_HISTORY,
    incremental.merge_unit_changes: incremental_sql.MERGED_UNITS,
    incremental.relink_after_plant_changes: incremental_sql.CROSSWALK_AFTER_PLANT_CHANGES,
    incremental.relink_changed_units: incremental_sql.CROSSWALK_DIFFERENCE,
    profiling.bridge_key_audit: profiling_sql.BRIDGE_KEY_GRADES,
    profiling.catch_all_names: profiling_sql.CATCH_ALL_NAMES,
    profiling.country_overlap_pairs: profiling_sql.COUNTRY_PAIRS,
    profiling.match_block_sizes: profiling_sql.BLOCK_SIZES,
    profiling.mine_spelling_pairs: profiling_sql.SPELLING_PAIRS,
    profiling.registry_profile: profiling_sql.COLUMN_PROFILE,
    profiling.repeated_id_conflicts: profiling_sql.REPEATED_IDS,
    resumable.link_resumable_by_country: linking_sql.CROSSWALK_BY_COUNTRY,
    steps.bridge_join: steps_sql.BRIDGE_PAIRS,
    steps.chained_containment_join: steps_sql.MATCH_COMBINATIONS,
    steps.containment_join: steps_sql.PLANT_MATCHES,
    steps.count_sources: steps_sql.SOURCE_COUNTS,
    steps.count_unmatched: steps_sql.UNMATCHED_COUNTS,
    steps.explain_match_rule: steps_sql.RULE_CONDITIONS,
    steps.export_bridge_csv: steps_sql.BRIDGED_IDS,
    steps.keep_first_records: steps_sql.FIRST_TARGET_ROWS,
    steps.keep_first_unit: steps_sql.FIRST_UNIT_ROWS,
    steps.matching_descriptions: steps_sql.MATCHING_DESCRIPTIONS,
    steps.overlapping_names: steps_sql.OVERLAPPING_NAMES,
    steps.plants_by_bridge: steps_sql.PLANTS_BY_BRIDGE,
    steps.units_by_bridge: steps_sql.UNITS_BY_BRIDGE,
    steps.units_with_plant: steps_sql.UNITS_WITH_PLANT,
    steps.unmatched_ids: steps_sql.UNMATCHED_IDS,
    stewardship.backfill_manual_links: stewardship_sql.BACKFILLED_LINKS,
    stewardship.check_manual_links: stewardship_sql.MANUAL_LINK_PROBLEMS,
    stewardship.fill_missing_links: stewardship_sql.FILLED_CROSSWALK,
    stewardship.link_with_overrides: stewardship_sql.CROSSWALK_WITH_OVERRIDES,
    stewardship.resolve_alias_chains: stewardship_sql.RESOLVED_ALIASES,
    stewardship.rewrite_plant_names: stewardship_sql.RENAMED_PLANTS,
    variants.fill_bridge_keys: variants_sql.FILLED_BRIDGE_KEYS,
    variants.link_on_distinctive_words: variants_sql.DISTINCTIVE_WORD_LINKS,
    variants.link_unit_by_capacity: variants_sql.UNITS_BY_CAPACITY,
    variants.link_with_spellings: variants_sql.CROSSWALK_WITH_SPELLINGS,
    variants.link_without_accents: variants_sql.CROSSWALK_WITHOUT_ACCENTS,
    variants.merged_unit_records: variants_sql.MERGED_UNIT_RECORDS,
    variants.preferred_spellings: variants_sql.PREFERRED_SPELLINGS,
    variants.repair_bridge_keys: variants_sql.PROPOSED_BRIDGE_KEYS,
    variants.spread_links_within_plant: variants_sql.LINKS_SPREAD_TO_SISTERS,
}
BRUTE_FORCE_VERIFIED_JOBS = [
    audits.score_cutoff_sweep,
    deliveries.stream_link_anchor_files,
    estimates.estimate_match_rate,
    feeds.stream_canonicalize_names,
    intake.export_registry_csv,
    intake.load_anchor_csv,
    intake.quarantine_bad_lines,
    intake.read_registry_csv,
    intake.validate_registry_files,
    learned.learn_match_weights,
]
FILE_INPUT_JOBS = [intake.load_anchor_csv]
# Jobs whose window, graph or ordering logic has to propagate state across partition boundaries.
PARTITION_SENSITIVE_JOBS = [
    incremental.crosswalk_history,
    incremental.merge_unit_changes,
    stewardship.link_with_overrides,
    stewardship.resolve_alias_chains,
    variants.link_unit_by_capacity,
]

get_expected_results = cache(Expected)
parametrize_datasets = pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. They run concurrently because query planning dominates on tables this small."""

    def run_job(job, data_dir, session):
        return job(session, data_dir).toArrow()

    cluster_session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        cluster_session.conf.set(name, value)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case.get("data")): pool.submit(
            run_job,
            case["job"],
            request.getfixturevalue(case.get("data", "odd_dir")),
            spark if "data" in case else cluster_session,
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_VERIFIED_JOBS)
@parametrize_datasets
def test_job_matches_reference_sql(request, results, job, data):
    assert_matches_sql(
        results[job, data].result(),
        SQL_VERIFIED_JOBS[job],
        request.getfixturevalue(data),
    )


@pytest.mark.parametrize("job", BRUTE_FORCE_VERIFIED_JOBS)
@parametrize_datasets
def test_job_matches_brute_force(request, results, job, data):
    if data == "empty_dir" and job in FILE_INPUT_JOBS:
        assert isinstance(results[job, data].exception(), InputError)
        return
    expected = getattr(
        get_expected_results(request.getfixturevalue(data)), job.__name__
    )()
    assert_rows_equal(results[job, data].result(), expected)


@pytest.mark.parametrize("job", PARTITION_SENSITIVE_JOBS)
def test_job_matches_reference_with_many_partitions_and_no_broadcasts(
    results, odd_dir, job
):
    if job in SQL_VERIFIED_JOBS:
        assert_matches_sql(results[job, None].result(), SQL_VERIFIED_JOBS[job], odd_dir)
    else:
        assert_rows_equal(
            results[job, None].result(),
            getattr(get_expected_results(odd_dir), job.__name__)(),
        )
