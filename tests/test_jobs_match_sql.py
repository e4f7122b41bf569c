"""Compare every job that produces an exact result with its SQL specification."""

import pytest

from mailsift.catalog import discover_jobs
from mailsift.specification import has_sql
from tests import corpora
from tests.compare import assert_matches_sql

# One job per scaling strategy, plus all streaming jobs.
REPRESENTATIVE_JOBS = (
    "run_experiment",
    "cross_validate_lexicon",
    "labelled_lexicon_features",
    "supplied_lexicon_classifier",
    "threshold_curve",
    "score_inbox",
    "stream_score_inbox",
    "stream_spam_rate",
    "stream_new_terms",
    "stream_train_model",
    "stream_report_metrics",
)


def parametrize_jobs(always_run=None):
    """Parametrize over jobs with a SQL specification. If ``always_run`` is given, mark all other jobs as exhaustive."""
    cases = [
        pytest.param(
            job,
            id=name,
            marks=(
                ()
                if always_run is None or name in always_run
                else pytest.mark.exhaustive
            ),
        )
        for name, job in discover_jobs().items()
        if has_sql(job)
    ]
    return pytest.mark.parametrize("job", cases)


@pytest.fixture(scope="module", params=corpora.make_edge_case_tables())
def unusual_data(request, tmp_path_factory):
    return corpora.write_tables(
        corpora.make_edge_case_tables()[request.param],
        tmp_path_factory.mktemp(request.param),
    )


@pytest.mark.exhaustive
@parametrize_jobs()
def test_matches_sql_on_sample_tables(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), job, sample_data)


@pytest.mark.exhaustive
@parametrize_jobs()
def test_matches_sql_on_edge_case_tables(spark, unusual_data, job):
    assert_matches_sql(job(spark, unusual_data), job, unusual_data)
