"""Secret scans on texts made up for these tests; none of the credentials is real."""

from __future__ import annotations

import random
import re
import string

from pageflow.llm.secret_scan import scan_secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def runs(text, allowed, prefix, least):
    """Maximal runs of ``allowed`` characters that begin with ``prefix``, found one after another."""
    at, found = 0, []
    while (at := text.find(prefix, at)) >= 0 if prefix else at < len(text):
        end = at + len(prefix)
        while end < len(text) and text[end] in allowed:
            end += 1
        if end - at >= least:
            found.append((at, end))
        at = max(end, at + 1)
    return found


def known(text):
    spans = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    spans += [("access", *s) for s in runs(text, string.ascii_uppercase + string.digits, "AKIA", 20)]
    return spans + [("hex", *s) for s in runs(text, "0123456789abcdef", "", 24)]


def test_known_forms_and_novel_strings(spark):
    rng = random.Random(11)
    noise = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    prose = "the request authentication configuration reads organization_configuration and the response handler " * 3
    hidden = noise(28)
    novel = f"{prose}\nuse the bearer credential {hidden} for now, again {hidden}\n{prose}"
    names = f"{prose}\nthe login organization_configuration_handler and key authentication_response\n{prose}"
    pieces = ["password", "PASSWD", "ſecret", "secret", "to", "token", " = ", ":", "'", '"', "AKIA", "AKIA" + "A1B2" * 5, "é", "\n",
              "0123456789abcdef" * 2, "abc", "api_key", "apikey", "xyz/+=", "short", "=", " "]
    texts = [None, "", "token=short", "token = 'abcdef'", "AKIA" + "Z" * 15, "AKIA" + "Z" * 16, "a" * 23, "b" * 24, "x" * 60_000]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(300)] + [texts[-1], novel, names]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(docs.repartition(3)).collect()}
    order = {"assign": 0, "access": 1, "hex": 2}
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[0] != "novel"] == sorted(known(text or ""), key=lambda s: (s[1], order[s[0]]))
        assert found[i] == sorted(found[i], key=lambda s: s[1])
    at = novel.index(hidden)
    assert found[len(texts) - 2] == [("novel", at, at + 28)]
    assert found[len(texts) - 1] == []
    assert scan_secrets(docs.limit(0)).count() == 0
