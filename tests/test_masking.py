"""Card and long numbers hidden, against a plain search. All numbers are made up."""

import random
import re

from parley.operators.masking import mask_numbers
from parley.plans import queries as Q


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_mask(text):
    out, at, cards, numbers = "", 0, 0, 0
    while at < len(text):
        found = None
        if "0" <= text[at] <= "9" and not (at and "0" <= text[at - 1] <= "9"):
            for end in range(at + 1, min(len(text), at + 40) + 1):
                part = text[at:end]
                if re.fullmatch(r"[0-9](?:[  -]?[0-9])*", part) and not re.match("[0-9]", text[end:]):
                    digits = re.sub("[^0-9]", "", part)
                    found = end if 13 <= len(digits) <= 19 and luhn(digits) else found
            run = re.match("[0-9]+", text[at:]).end()
            cards += found is not None
            numbers += found is None and run >= 8
            end = found or at + run
            hide = found is not None or run >= 8
            out += re.sub("[0-9]", "*", text[at:end]) if hide else text[at:end]
            at = end
        else:
            out, at = out + text[at], at + 1
    return cards, numbers, out


def test_masking_equals_a_plain_search(spark):
    pick = random.Random(6)

    def card():
        body = "".join(pick.choices("0123456789", k=pick.randrange(12, 19)))
        body += next(d for d in "0123456789" if luhn(body + d))
        return "".join(c + (pick.choice("  -") if pick.random() < 0.2 else "") for c in body[:-1]) + body[-1]

    parts = [card, card, lambda: "".join(pick.choices("0123456789", k=pick.randrange(1, 22))), lambda: pick.choice([" ", "-", "  ", "a", "1,5%", "٣", "\n", " "])]
    texts = ["", "4111 1111 1111 1111", "no numbers", "8-800-555-35-35", "0000000000000"]
    texts += ["".join(pick.choice(parts)() for _ in range(pick.randrange(1, 7))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "dialog_id long, full_dialog_text string")
    masked = mask_numbers(df)
    found = {r.dialog_id: (r.n_cards, r.n_numbers, r.full_dialog_text) for r in masked.collect()}
    assert found == {i: plain_mask(t) for i, t in enumerate(texts)}
    assert sum(f[0] for f in found.values()) > 100
    again = mask_numbers(masked.drop("n_cards", "n_numbers")).agg({"n_cards": "sum", "n_numbers": "sum"}).first()
    assert tuple(again) == (0, 0)


def test_query_on_transcripts(spark, sf001):
    texts = {r.dialog_id: r.full_dialog_text for r in Q.recent_transcripts_calendar(spark, sf001).collect()}
    rows = Q.mask_personal_data(spark, sf001).collect()
    assert {r.dialog_id: (r.n_cards, r.n_numbers, r.masked_text) for r in rows} == {k: plain_mask(t) for k, t in texts.items()}
    assert any(r.n_numbers for r in rows)
