"""Check physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from orthoweave.jobs import REPORTS
from orthoweave.plans.mapping import ortholog_mapping
from orthoweave.sources import Sources

# These operators either compare every pair of rows or run row-at-a-time Python UDFs.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan_of(capsys, at_scale):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_mapping_uses_column_pruning_and_predicate_pushdown(
    spark, empty_extracts, plan_of
):
    plan = plan_of(ortholog_mapping(Sources(spark, empty_extracts)))
    assert "ReadSchema: struct<id:bigint,mgi_gene_acc_id:string,symbol:string>" in plan
    assert "EqualTo(species,human)" in plan


def test_evidence_joins_shuffle_human_genes_once(spark, empty_extracts, plan_of):
    plan = plan_of(REPORTS["human_gene_wide"](spark, empty_extracts))
    assert len(re.findall(r"hashpartitioning\(hg_id#", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "gene_records_display",
        "mouse_gene_flat",
        "overlapping_genes",
        "list_term_suggestions",
        "candidate_gene_ranking",
        "list_bin_enrichment",
    ],
)
def test_large_tables_avoid_broadcasts_and_slow_operators(
    spark, tiny_extracts, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, tiny_extracts))
    assert not [
        operator
        for operator in (*SLOW_OPERATORS, "BroadcastExchange")
        if operator in plan
    ]
