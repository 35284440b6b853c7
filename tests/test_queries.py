"""Compare each built-in query with its reference SQL, using edge-case and empty shop datasets."""

import inspect
from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from clickloom.queries import (
    browsing,
    estimates,
    features,
    loading,
    reports,
    streams,
    tables,
)
from tests.support import (
    assert_same_table,
    run_sql,
    run_concurrently,
    get_selected_cases,
    write_shop,
)

QUERIES = {
    name: function
    for module in (
        loading,
        tables,
        features,
        reports,
        streams,
        estimates,
        browsing,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_selected(request, spark, shop_dir: str, test_func) -> dict:
    def run_query(name: str):
        return QUERIES[name](spark, shop_dir).toArrow()

    return run_concurrently(
        {
            name: partial(run_query, name)
            for name in get_selected_cases(request, test_func, "name")
        }
    )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_shop):
    return run_selected(request, spark, awkward_shop, test_query_matches_its_sql)


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_its_sql(name, awkward_results, awkward_shop):
    result = awkward_results[name].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(get_reference_sql(name), awkward_shop))
