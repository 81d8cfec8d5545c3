"""Question routing and scope matching (questions made up for the tests)."""

from __future__ import annotations

from wellscope.operators.questions import classify_questions

BASINS = ["Kestrel Trough", "Pallid Arch", "Kestrel", "Ochre Platform", "", None, "-Rim (N.)", *[f"Field {i}" for i in range(6000)]]


def test_routing_and_scope(spark):
    qs = spark.createDataFrame([
        (1, "Which wells are HIGHEST RISK in kestrel trough?"),
        (2, "Which operator has the most exposure in Pallid Arch?"),
        (3, "What is the forecast?"),
        (4, "Which intervention worked best"),
        (5, "How is  Ochre Platform  doing?"),
        (6, "Show workover candidate wells"),
        (7, "zz"),
        (8, "x" * 501),
        (9, "status of kestrelville and pallid arch"),
        (10, "Trends for kestrel trough vs pallid arch"),
        (11, "How is ochre  platform doing?"),
        (12, "And field 5999?"),
        (13, "Status of -rim (n.) now"),
        (14, "Status of x-rim (n.)"),
    ], "question_id bigint, question string")
    basins = spark.createDataFrame([(x,) for x in BASINS], "basin string")
    got = {r.question_id: (r.valid, r.branch, r.scope_basin)
           for r in classify_questions(qs, basins).collect()}
    assert got[1] == (True, "highest_risk", "Kestrel Trough")
    assert got[2] == (True, "operator_exposure", "Pallid Arch")
    assert got[3] == (True, "quarter_exposure", None)
    assert got[4] == (True, "best_roi", None)
    assert got[5] == (True, "basin_status", "Ochre Platform")
    assert got[11] == (True, "retrieval", None)  # two spaces inside the name: no basin match
    assert got[6] == (True, "retrieval", None)
    assert got[7] == (False, "invalid", None)
    assert got[8] == (False, "invalid", None)
    assert got[9] == (True, "basin_status", "Pallid Arch")  # "kestrel" needs a word boundary
    assert got[10] == (True, "basin_status", "Kestrel Trough")  # earliest, longest name
    assert got[12] == (True, "basin_status", "Field 5999")
    assert got[13] == (True, "basin_status", "-Rim (N.)")
    assert got[14] == (True, "retrieval", None)
