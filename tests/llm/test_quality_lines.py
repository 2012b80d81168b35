"""Prose is no page furniture for quoting someone or naming a policy. All lines are made up for the test."""

from gated_progress.llm import quality

PROSE = [
    "Il a dit « oui » et « non ».",
    "Le maire a répondu « nous verrons demain », puis il a ajouté « rien n'est décidé » avant de quitter la salle.",
    "Sie sagte »ja«, er sagte »nein«, und alle gingen nach Hause.",
    "The town council met on Monday to talk about the new privacy policy, and after two hours of debate it was put off again. " * 5,
]
FURNITURE = [
    "Home | News | Sport", "Start » Shop » Shoes", "« Back | Next »", "About us • Our team • Contact",
    "All rights reserved.", "Privacy policy and terms of use", "Please enable JavaScript to view this page.",
]


def test_only_lines_made_of_furniture_fail(spark):
    lines = spark.createDataFrame([(line,) for line in PROSE + FURNITURE], "line string")
    failing = {r["line"] for r in lines.where(quality.failing_line(lines.line)).collect()}
    assert failing == set(FURNITURE)


def test_an_article_in_one_line_is_kept(documents):
    words = " ".join(f"word{i}" for i in range(300))
    assert quality.keep_clean(documents([(1, f"{words} privacy policy {words[:50]}")])).count() == 1
