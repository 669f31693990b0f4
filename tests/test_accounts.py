"""Leads matched to accounts by company name."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from revpulse import jobs
from revpulse.operators.accounts import match_leads_to_accounts
from revpulse.sources.crm import CRM_SCHEMAS, load_crm
from tests.conftest import ts

M = ts("2025-01-01 00:00:00")


def _match(spark, companies, names):
    leads = spark.createDataFrame([(i, None, None, None, None, None, c, M) for i, c in enumerate(companies)], CRM_SCHEMAS["leads"])
    accounts = spark.createDataFrame(list(enumerate(names, 100)), CRM_SCHEMAS["accounts"])
    return {r.lead_id: (r.account_id, r.edits, r.candidates) for r in match_leads_to_accounts(leads, accounts).collect()}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def _by_trying_all(companies, names):
    want = {}
    for i, company in companies:
        company = " ".join((company or "").lower().split())
        for edits, same in ((0, str.__eq__), (1, _one_edit)):
            found = [a for a, n in names if company and " ".join((n or "").lower().split()) and same(company, " ".join(n.lower().split()))]
            if found:
                want[i] = (found[0] if len(found) == 1 else None, edits, len(found))
                break
    return want


def test_matches_by_hand(spark):
    long = "long name " * 100
    names = ["Acme  GmbH ", "acme gmbh", "Müller", "Globex", "Globix", "　", None, "x", "A B", long + "ltd"]
    companies = [" ACME gmbh", "acme gmb", "Muller", "Globox", "Globex", "globe", "", " \t", None, "yz", "y", "ab", "ba", long + "lt", "lobix", "Gloebx"]
    assert _match(spark, companies, names) == {
        0: (None, 0, 2), 1: (None, 1, 2), 2: (102, 1, 1), 3: (None, 1, 2), 4: (103, 0, 1), 5: (103, 1, 1),
        10: (107, 1, 1), 11: (108, 1, 1), 13: (109, 1, 1), 14: (104, 1, 1)}


def test_matches_of_many_similar_names(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aab c") for _ in range(rng.randrange(7))) for _ in range(700)]
    got = _match(spark, texts[:400], texts[400:])
    assert got == _by_trying_all(list(enumerate(texts[:400])), list(enumerate(texts[400:], 100)))
    assert {e for _, e, _ in got.values()} == {0, 1}


def test_matches_of_a_whole_mirror(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        crm = load_crm(spark, os.path.join(data_dir, folder))
        leads = {(r.lead_id, r.company) for r in crm.leads.where("account_id IS NULL").collect()}
        by_company = defaultdict(list)
        for lead, company in leads:
            by_company[company].append(lead)
        found = _by_trying_all([(c, c) for c in by_company], [tuple(r) for r in crm.accounts.collect()])
        want = {(lead, *match) for c, match in found.items() for lead in by_company[c]}
        rows = jobs.match_leads_to_accounts(spark, os.path.join(data_dir, folder)).collect()
        assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0
