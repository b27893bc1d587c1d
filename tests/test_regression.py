"""Regression study: two-stage gap filling, repeated years, the fit and scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panel_analytics.operators import regression as reg
from panel_analytics.plans import regression_jobs as rj
from panel_analytics.presets import REGRESSION, RegressionSpec
from panel_analytics.sources.tables import read_table

from .helpers import country_frame, indicator_frame


def test_two_stage_imputation(spark):
    spec = RegressionSpec(label="L.B", features=("X.A",), extra_codes=(),
                          train_years=(2000, 2000, 2001, 2002), score_years=(2002,),
                          score_region="R1")
    country = country_frame(spark, [(c, "R1") for c in ["AAA", "BBB", "CCC", "DDD"]])
    rows = [("AAA", "X.A", 2000, 10.0), ("BBB", "X.A", 2000, 0.0), ("DDD", "X.A", 2000, 30.0),
            ("AAA", "L.B", 2000, 1.0), ("BBB", "L.B", 2000, 2.0), ("CCC", "L.B", 2000, 3.0),
            ("DDD", "L.B", 2000, 4.0), ("AAA", "L.B", 2001, 5.0), ("BBB", "L.B", 2001, 6.0),
            ("AAA", "X.A", 2002, 40.0), ("BBB", "X.A", 2002, 20.0), ("AAA", "L.B", 2002, 7.0)]
    train, _ = rj.training_rows(indicator_frame(spark, rows), country, spec)
    got = sorted((r.countrycode, r.year, r.x_a, r.l_b) for r in train.collect())
    expected = sorted(
        [(c, 2000, x, lab) for c, x, lab in [("AAA", 10, 1), ("BBB", 10, 2), ("CCC", 10, 3),
                                             ("DDD", 30, 4)]] * 2
        + [("AAA", 2001, 18, 5), ("BBB", 2001, 18, 6), ("AAA", 2002, 40, 7), ("BBB", 2002, 20, 3.5)])
    assert len(got) == 12
    for g, e in zip(got, expected):
        assert g[:2] == e[:2] and g[2] == pytest.approx(e[2]) and g[3] == pytest.approx(e[3])


def test_observed_mean_rule(spark):
    spec = RegressionSpec(label="L.B", features=("X.A",), extra_codes=(), train_years=(2000,),
                          yearly_fill="observed")
    country = country_frame(spark, [(c, "R1") for c in ["AAA", "BBB", "CCC", "DDD"]])
    rows = [("AAA", "X.A", 2000, 10.0), ("BBB", "X.A", 2000, 0.0), ("DDD", "X.A", 2000, 30.0),
            ("CCC", "L.B", 2000, 3.0)]
    train, _ = rj.training_rows(indicator_frame(spark, rows), country, spec)
    got = {r.countrycode: r.x_a for r in train.collect()}
    assert got == pytest.approx({"AAA": 10.0, "BBB": 0.0, "CCC": 40 / 3, "DDD": 30.0})


@pytest.mark.parametrize("noisy", [False, True])
def test_fit_recovers_plane(spark, noisy):
    base = [(1, 2, 9, 9.5, 2), (2, 1, 8, 8, 1), (3, 5, 22, 21, 2), (4, 3, 18, 18, 1), (5, 8, 35, 36, 1)]
    rows = []
    for a, b, exact, noisy_y, copies in base:
        rows += [(float(a), float(b), float(noisy_y if noisy else exact))] * (copies if noisy else 1)
    df = spark.createDataFrame(rows, "a double, b double, y double")
    coef = {r.term: r.coefficient for r in reg.fit_ols(df, "y", ["a", "b", "b"]).collect()}
    assert coef["intercept"] == pytest.approx(1, abs=1e-9)
    assert coef["a"] == pytest.approx(2, abs=1e-9)
    assert coef["b"] == pytest.approx(3, abs=1e-9)


def test_rank_deficient_group_gives_no_rows(spark):
    rows = [("g1", float(i), float(2 * i), float(i + 1)) for i in range(10)]
    rows += [("g2", float(i), float(i * i % 7), float(3 * i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    got = reg.fit_ols(df, "y", ["a", "b"], ["g"], min_rows=3, require_full_rank=True).collect()
    assert {r.g for r in got} == {"g2"}


def test_study_matches_numpy(spark, medium):
    ind = read_table(spark, medium, "indicators").toPandas()
    country = read_table(spark, medium, "country").toPandas()
    study = PandasStudy(ind, country, REGRESSION)
    beta, means, _ = study.fit()
    rows = study.scoring(REGRESSION.score_region, means)
    expected = pd.DataFrame({"country": rows.index, "year": rows.year,
                             "expected": beta[0] + rows[study.feats].to_numpy() @ beta[1:]})
    got = rj.regression_study(spark, medium).toPandas()
    assert set(got.indicator) == {"NY-GDP-PCAP-KD"}
    merged = got.merge(expected, on=["country", "year"], how="outer")
    assert len(merged) == len(got) == len(expected) > 0
    np.testing.assert_allclose(merged.prediction, merged.expected, rtol=1e-7, atol=1e-6)


def test_per_region_fit_matches_numpy(spark, medium):
    from panel_analytics.functions.codes import column_name
    from panel_analytics.operators.panel import region_countries
    indicators = read_table(spark, medium, "indicators")
    country = read_table(spark, medium, "country")
    regions = region_countries(country, any_region=True)
    train, _ = rj.training_rows(indicators, country, REGRESSION, regions, ("region",))
    pdf = train.toPandas()
    feats = [column_name(f) for f in REGRESSION.distinct_features]
    label = column_name(REGRESSION.label)
    got = rj.regression_per_region(spark, medium).toPandas()
    for region, rows in pdf.groupby("region"):
        design = np.column_stack([np.ones(len(rows)), rows[feats].to_numpy()])
        fitted = got[got.region == region].set_index("term")
        if len(rows) < 7 or np.linalg.matrix_rank(design) < 7:
            assert fitted.empty
            continue
        beta, *_ = np.linalg.lstsq(design, rows[label].to_numpy(), rcond=None)
        assert (fitted.n_rows == len(rows)).all()
        terms = ["intercept", *REGRESSION.distinct_features]
        np.testing.assert_allclose(fitted.loc[terms, "coefficient"].to_numpy(), beta,
                                   rtol=1e-6, atol=1e-6 * np.abs(beta).max())


def test_holdout_residuals_match_direct_computation(spark, medium):
    got = rj.regression_holdout_evaluation(spark, medium).toPandas().set_index("year")
    spec = RegressionSpec(train_years=tuple(y for y in REGRESSION.train_years if y < 2004))
    indicators = read_table(spark, medium, "indicators")
    country = read_table(spark, medium, "country")
    train, means = rj.training_rows(indicators, country, spec)
    coef = rj.fit_study(train, spec)
    scored = reg.predict(rj.scoring_rows(indicators, country, means, spec), coef,
                         rj.feature_columns(spec)).toPandas()
    ind = indicators.toPandas()
    keys = set(country.toPandas().countrycode) - {"CountryCode"}
    lab = ind[(ind.indicatorcode == spec.label) & ind.countrycode.isin(keys) & ind.value.notna()
              & ind.year.notna()]
    lab = lab[~np.isnan(lab.value)].groupby(["countrycode", "year"]).value.mean().reset_index()
    m = scored.merge(lab, on=["countrycode", "year"])
    m["res"] = m.value - m.prediction
    for year, g in m.groupby("year"):
        row = got.loc[year]
        assert row.n == len(g)
        assert row.rmse == pytest.approx(np.sqrt((g.res ** 2).mean()), rel=1e-9)
        assert row.bias == pytest.approx(g.res.mean(), rel=1e-9, abs=1e-6)


def test_moment_fit_agrees_with_mllib(spark, medium):
    from panel_analytics.functions.codes import column_name
    train, _ = rj.training_rows(read_table(spark, medium, "indicators"),
                                read_table(spark, medium, "country"))
    feats = [column_name(f) for f in REGRESSION.distinct_features]
    label = column_name(REGRESSION.label)
    ours = {r.term: r.coefficient for r in reg.fit_ols(train, label, feats).collect()}
    mllib = {r.term: r.coefficient for r in reg.fit_mllib(train, label, feats).collect()}
    assert set(ours) == set(mllib)
    for term, value in ours.items():
        assert value == pytest.approx(mllib[term], rel=1e-6, abs=1e-6)


class PandasStudy:
    """The regression study's matrices and fit, one year at a time in pandas."""

    def __init__(self, ind: pd.DataFrame, country: pd.DataFrame, spec: RegressionSpec):
        keys = set(country.countrycode) - {"CountryCode"}
        ok = ind[ind.countrycode.isin(keys) & ind.year.notna() & ind.value.notna()]
        ok = ok[~np.isnan(ok.value.astype(float))]
        self.clean = ok.groupby(["countrycode", "indicatorcode", "year"]).value.mean().reset_index()
        self.country, self.spec = country, spec
        self.feats = list(spec.distinct_features)

    def year_frame(self, year, codes, members=None):
        d = self.clean[(self.clean.year == year) & self.clean.indicatorcode.isin(codes)]
        if members is not None:
            d = d[d.countrycode.isin(members)]
        wide = d.pivot(index="countrycode", columns="indicatorcode", values="value")
        out = pd.DataFrame(index=wide.index)
        for code in codes:
            if code not in wide or wide[code].notna().sum() == 0:
                out[code] = np.nan
            elif self.spec.yearly_fill == "zero_mean":
                v = wide[code].fillna(0.0)
                out[code] = v.where(v != 0, v.sum() / len(v))
            else:
                out[code] = wide[code].fillna(wide[code].mean())
        out["year"] = year
        return out

    def training(self):
        stacked = pd.concat([self.year_frame(y, self.spec.matrix_codes) for y in self.spec.train_years])
        means = stacked[self.feats].mean()
        stacked[self.feats] = stacked[self.feats].fillna(means)
        return stacked[stacked[self.spec.label].notna()], means

    def fit(self):
        train, means = self.training()
        design = np.column_stack([np.ones(len(train)), train[self.feats].to_numpy()])
        beta, *_ = np.linalg.lstsq(design, train[self.spec.label].to_numpy(), rcond=None)
        return beta, means, train

    def scoring(self, region, means):
        members = set(self.country.countrycode[self.country.region == region])
        frames = [self.year_frame(y, self.spec.scoring_codes, members) for y in self.spec.score_years]
        rows = pd.concat(frames)
        rows[self.feats] = rows[self.feats].fillna(means)
        return rows


def _tables(spark, base):
    return (read_table(spark, base, "indicators").toPandas(),
            read_table(spark, base, "country").toPandas())


def _renamed(df, spec):
    from panel_analytics.functions.codes import column_name
    return df.rename(columns={c: column_name(c) for c in spec.matrix_codes})


@pytest.fixture(scope="module")
def medium_tables(spark, medium):
    return _tables(spark, medium)


def test_training_and_scoring_matrices_match_pandas(spark, medium, medium_tables):
    study = PandasStudy(*medium_tables, REGRESSION)
    train, means = study.training()
    exp = _renamed(train.reset_index(), REGRESSION)
    got = rj.regression_training_matrix(spark, medium).toPandas()
    cols = list(got.columns)
    key = ["year", "countrycode"]
    a = got.sort_values(key).reset_index(drop=True)
    b = exp[cols].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    np.testing.assert_allclose(a[cols[2:]].to_numpy(float), b[cols[2:]].to_numpy(float), rtol=1e-9)
    scoring = _renamed(study.scoring(REGRESSION.score_region, means).reset_index(), REGRESSION)
    got = rj.regression_scoring_matrix(spark, medium).toPandas()
    cols = list(got.columns)
    a = got.sort_values(key).reset_index(drop=True)
    b = scoring[cols].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) and (a.countrycode == b.countrycode).all()
    np.testing.assert_allclose(a[cols[2:]].to_numpy(float), b[cols[2:]].to_numpy(float), rtol=1e-9)


def test_observed_mean_study_matches_pandas(spark, medium, medium_tables):
    from panel_analytics.presets import with_fill
    spec = with_fill(REGRESSION, "observed")
    study = PandasStudy(*medium_tables, spec)
    beta, means, _ = study.fit()
    rows = study.scoring(spec.score_region, means)
    rows["expected"] = beta[0] + rows[study.feats].to_numpy() @ beta[1:]
    got = rj.regression_study_observed_mean(spark, medium).toPandas()
    m = got.merge(rows.reset_index().rename(columns={"countrycode": "country"}),
                  on=["country", "year"], how="outer")
    assert len(m) == len(got) == len(rows)
    np.testing.assert_allclose(m.prediction, m.expected, rtol=1e-7, atol=1e-6)


def test_fit_metrics_and_all_regions_match_pandas(spark, medium, medium_tables):
    study = PandasStudy(*medium_tables, REGRESSION)
    beta, means, train = study.fit()
    y = train[REGRESSION.label].to_numpy()
    res = y - (beta[0] + train[study.feats].to_numpy() @ beta[1:])
    got = rj.regression_fit_metrics(spark, medium).first()
    assert got.n_rows == len(train)
    assert got.r2 == pytest.approx(1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-7)
    assert got.rmse == pytest.approx(np.sqrt((res ** 2).mean()), rel=1e-7)
    assert got.mae == pytest.approx(np.abs(res).mean(), rel=1e-7)
    scored = rj.regression_scoring_all_regions(spark, medium).toPandas()
    country = medium_tables[1]
    for region in sorted(set(country.region.dropna()) - {"Region"}):
        rows = study.scoring(region, means)
        exp = beta[0] + rows[study.feats].to_numpy() @ beta[1:]
        mine = scored[scored.region == region].set_index(["country", "year"]).prediction
        exp = pd.Series(exp, index=pd.MultiIndex.from_arrays([rows.index, rows.year]))
        assert len(mine) == len(exp)
        np.testing.assert_allclose(mine.loc[exp.index].to_numpy(), exp.to_numpy(), rtol=1e-7)


@pytest.mark.parametrize("rule,expected", [("zero_mean", [10.0, 10.0, 10.0, 30.0]),
                                            ("observed", [10.0, 0.0, 40 / 3, 30.0])])
def test_yearly_fill_rules(spark, rule, expected):
    from panel_analytics.operators import matrix as mx
    # Country AAA..DDD in one year: 10, 0, missing (DDD reports only another code), 30.
    obs = spark.createDataFrame(
        [("AAA", "X.A", 2000, 10.0), ("BBB", "X.A", 2000, 0.0), ("CCC", "Y.B", 2000, 5.0),
         ("DDD", "X.A", 2000, 30.0), ("AAA", "Y.B", 2001, 1.0)],
        "countrycode string, indicatorcode string, year int, value double")
    got = mx.year_matrix(obs, ["X.A", "Y.B"], [2000, 2001], rule=rule).collect()
    by_key = {(r.year, r.countrycode): r.x_a for r in got}
    assert [by_key[(2000, c)] for c in ["AAA", "BBB", "CCC", "DDD"]] == pytest.approx(expected)
    assert by_key[(2001, "AAA")] is None  # nobody reports X.A in 2001


def test_shuffle_partitions_for():
    from panel_analytics.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 2**20, cores=8) == 16
    assert shuffle_partitions_for(1024 * 2**30, cores=8) == 4096
