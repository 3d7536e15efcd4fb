"""Catalogue, bug and audience queries checked against independent SQL over the sample tables."""

import pytest


def test_new_versions_get_their_builds(spark, sf_dir):
    from crashflow.operators import dimensions as dim
    from crashflow.sources.tables import Tables

    t = Tables(spark, sf_dir)
    new = dim.update_product_versions(t.release_builds, t.product_versions)
    builds = dim.new_version_builds(t.release_builds, new)
    with_builds = {r.version_string for r in builds.select("version_string").distinct().collect()}
    assert {r.version_string for r in new.collect()} == with_builds
    final = builds.filter(builds.version_string.endswith("(beta)")).collect()
    release_ids = {r.build_id for r in t.release_builds.filter("lower(build_type) = 'release'").collect()}
    assert final and all(r.build_id in release_ids for r in final)
