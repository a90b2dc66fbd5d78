"""Replace personal data by surrogates that keep a text readable.

Found entities (e-mail and IP addresses, phone, card, social security and
international bank account numbers, access tokens, and names after a form of
address) are replaced, not masked:

* keyed: a surrogate follows from a secret key and the entity, so it can't be
  traced back without the key;
* consistent: one entity has the same surrogate wherever it stands, however
  it is written (digits grouped otherwise, with or without the country code 1,
  other letter case).  First and last
  names have surrogates of their own, so "Mrs Anna Petrova" and "Mrs Petrova"
  keep one last name, and a name found after a form of address is replaced
  wherever else it stands in the document;
* alike: kind, length of numbers, punctuation, letter case, script and the
  gender of first names stay;
* distinct: no two entities share a surrogate, and no surrogate is an entity
  of the corpus.  Candidates are checked against each other over all
  documents, and the ones that clash are drawn again.
"""

from __future__ import annotations

import hmac
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import stage

#: Forms of address and the gender of the names after them.
TITLES = {"Mr": "m", "Mister": "m", "Sir": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "господин": "m",
          "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Señora": "f", "госпожа": "f",
          "Dr": "any", "Doctor": "any", "Prof": "any", "Professor": "any"}

#: First names by script and gender.
FIRST_NAMES = {
    ("latin", "m"): ("Adam", "Bruno", "Carl", "David", "Erik", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul"),
    ("latin", "f"): ("Alice", "Clara", "Diana", "Emma", "Flora", "Helen", "Irene", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Кирилл", "Максим", "Олег", "Павел", "Роман"),
    ("cyrillic", "f"): ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Софья"),
}
#: Endings of further first names, which begin with syllables.
ENDINGS = {("latin", "m"): ("an", "or", "en", "us"), ("latin", "f"): ("a", "ia", "ina", "elle"),
           ("cyrillic", "m"): ("ан", "ор", "ен", "ий"), ("cyrillic", "f"): ("а", "ия", "ина", "ая")}
for _names in (FIRST_NAMES, ENDINGS):  # after a title that either gender bears
    _names.update({(script, "any"): _names[script, "m"] + _names[script, "f"] for script in ("latin", "cyrillic")})
#: Syllables for last names by script.
SYLLABLES = {"latin": ("ba", "den", "fel", "gor", "hart", "kin", "lan", "mer", "nor", "per", "ros", "sten", "tal", "ver", "wick", "zan"),
             "cyrillic": ("ба", "вер", "гор", "дан", "зор", "кал", "лин", "мир", "нов", "пет", "рос", "сав", "тар", "хар", "чер", "яр")}

ENTITY = re.compile(
    r"(?<!\w)(?=[\w.+(:-])(?:"  # entities begin where words do; said first, since most places fail it
    r"(?<![.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w:])(?P<ipv6>(?=[0-9a-fA-F:]{0,4}:)[0-9a-fA-F:]{5,39})(?![\w:])"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w.])(?P<card>\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\w)"
    r"|(?<![\w.-])(?P<ssn>(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4})(?![\w-])"
    r"|(?<![\w.])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}"
    r"|(?<!-)(?:1[ .-])?[2-9]\d{2}(?P<mark>[.-])[2-9]\d{2}(?P=mark)\d{4}(?!-))(?!\w)"
    r"|(?<!\w)(?P<secret>(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,})(?!\w)"
    rf"|(?<!\w)(?:{'|'.join(TITLES)})\.? (?P<name>[^\W\d_]+(?: [^\W\d_]+)?)(?!\w))")


#: A word that may be a name.
WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")

#: Start, end, kind and written form of a stretch of text with a surrogate of its own.
Part = tuple[int, int, str, str]


def plausible(kind: str, written: str) -> bool:
    """Whether an entity passes the checks that its kind has beyond its form."""
    if kind == "ipv6":
        # a few groups alone are mostly code or times
        try:
            return sum(map(bool, written.split(":"))) > 2 and bool(ipaddress.IPv6Address(written))
        except ValueError:
            return False
    if kind == "iban":
        return account_remainder(identity(kind, written)) == 1
    if kind == "card" and len(identity(kind, written)) == 15:
        digits = [int(d) for d in identity(kind, written)]
        return (sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0
    return True


def account_remainder(account: str) -> int:
    """The remainder by 97 of an international account number, which is 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def matches(text: str) -> Iterator[re.Match]:
    """The plausible matches of ``ENTITY``; where one isn't, another may begin inside it."""
    match = ENTITY.search(text)
    while match:
        good = plausible(match.lastgroup, match[match.lastgroup])
        if good:
            yield match
        match = ENTITY.search(text, match.end() if good else match.start() + 1)


def find_entities(text: str | None) -> list[list[Part]]:
    """The entities of a whole text in their order, each as its parts: first and last name, or a single one.

    Names must begin with capital letters; their kind carries script and, for first names, gender, such as
    ``name:latin:f`` and ``name:latin:last``.
    """
    entities, names = [], {}
    for match in matches(text or ""):
        kind = match.lastgroup
        start, end = match.span(kind)
        if kind != "name":
            entities.append([(start, end, kind, match[kind])])
            continue
        words = match[kind].split(" ")
        if not words[0][0].isupper():
            continue
        if not words[-1][0].isupper():
            words.pop()
        script = "cyrillic" if "Ѐ" <= words[0][0] <= "ӿ" else "latin"
        gender = TITLES[match[0].split()[0].rstrip(".")]
        # a single name is mostly a last name; with two, the first one shows the gender
        parts = []
        for word, role in zip(words, (gender, "last")[-len(words):]):
            parts.append((start, start + len(word), f"name:{script}:{role}", word))
            start += len(word) + 1
            names.setdefault(word.casefold(), parts[-1][2])
        entities.append(parts)
    return sorted(entities + other_mentions(text, names, entities)) if names else entities


def other_mentions(text: str, names: dict[str, str], entities: list[list[Part]]) -> list[list[Part]]:
    """Where the names (with their kinds) stand outside the entities, without a form of address.

    Initials are left out, since a single capital letter is mostly another word.
    """
    found: list[list[Part]] = []
    taken = iter([*((parts[0][0], parts[-1][1]) for parts in entities), (len(text), len(text))])
    start, end = next(taken)
    for match in WORD.finditer(text):
        while end <= match.start():
            start, end = next(taken)
        word = match[0]
        kind = names.get(word.casefold())
        if match.end() > start or not kind or len(word) == 1 or not word[0].isupper():
            continue
        part = (*match.span(), kind, word)
        before = found[-1][-1] if found else None
        if before and kind.endswith("last") and not before[2].endswith("last") and text[before[1]:match.start()] == " ":
            found[-1].append(part)
        else:
            found.append([part])
    return found


def identity(kind: str, written: str) -> str:
    """What all spellings of an entity have in common."""
    if kind in ("card", "phone", "ssn"):
        digits = re.sub(r"\D", "", written)
        return digits[1:] if kind == "phone" and len(digits) == 11 and digits[0] == "1" else digits
    if kind == "iban":
        return written.replace(" ", "")
    if kind == "ipv6":
        return ipaddress.IPv6Address(written).compressed
    return written.casefold()


def draw(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """A surrogate for an entity, in the form that ``identity`` gives."""

    def number(place: str, below: int) -> int:
        digest = hmac.digest(key, f"{kind}\0{entity}\0{attempt}\0{place}".encode("utf-8", "surrogatepass"), "sha256")
        return int.from_bytes(digest[:8]) % below

    if kind.startswith("name"):
        _, script, role = kind.split(":")
        if role == "last":
            syllables = SYLLABLES[script]
            return "".join(syllables[number(f"last{k}", len(syllables))] for k in range(3 + attempt // 4))
        first = FIRST_NAMES[script, role]
        if attempt < 2:
            return first[number("first", len(first))].casefold()
        # the listed names are taken
        syllables, endings = SYLLABLES[script], ENDINGS[script, role]
        return "".join(syllables[number(f"first{k}", len(syllables))] for k in range(1 + attempt // 3)) + endings[
            number("ending", len(endings))]
    if kind == "ip":
        return ".".join(str(1 + number(f"part{k}", 254)) for k in range(4))
    if kind == "ipv6":  # in the range set aside for examples
        return "2001:db8:" + ":".join(f"{1 + number(f'part{k}', 65_535):x}" for k in range(6))
    if kind == "iban":
        rest = "".join(str(number(str(k), 10)) if c.isdigit() else chr(65 + number(str(k), 26)) for k, c in enumerate(entity[4:]))
        return f"{entity[:2]}{98 - account_remainder(entity[:2] + '00' + rest):02}{rest}"
    if kind == "email":
        user, _, host = entity.rpartition("@")
        letters = "".join("abcdefghijklmnopqrstuvwxyz"[number(f"letter{k}", 26)] for k in range(8 + attempt))
        digits = "".join(str(number(f"digit{k}", 10)) for k in range(sum(c.isdigit() for c in user)))
        return f"{letters}{'.' * bool(digits)}{digits}@example.{host.rpartition('.')[2]}"
    pool = "0123456789abcdef" if kind == "secret" else "0123456789"
    keep = 1 if kind == "phone" else 0  # the first digit of the country or area code
    return entity[:keep] + "".join(pool[number(str(k), len(pool))] for k in range(keep, len(entity)))


def write_like(written: str, surrogate: str, kind: str) -> str:
    """The surrogate in the punctuation and letter case of the entity it replaces."""
    if kind in ("card", "phone", "ssn", "iban"):
        # a country code that isn't part of the identity stays
        left = iter("1" * (sum(c.isalnum() for c in written) - len(surrogate)) + surrogate)
        return "".join(next(left) if c.isalnum() else c for c in written)
    if written.isupper():
        return surrogate.upper()
    return surrogate.title() if kind.startswith("name") else surrogate


def _distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, entity, attempt`` of the entities whose first surrogate clashed, with the attempt that doesn't."""

    def draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, names, attempts = (c.to_pylist() for c in batch.columns)
            made = [draw(key, *row) for row in zip(kinds, names, attempts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], DRAWN)

    DRAWN = ["kind", "entity", "attempt", "surrogate"]
    attempts = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = stage(attempts.mapInArrow(draws, "kind string, entity string, attempt int, surrogate string"),
                      "surrogate-draws")
        # an entity of the corpus holds its own text (attempt -1); otherwise the earlier attempt keeps a surrogate
        claims = drawn.select("surrogate", "attempt", "kind", "entity").union(
            drawn.select("entity", F.lit(-1), "kind", "entity"))
        holders = (claims.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "entity")).alias("holder"),
                                                   F.count("*").alias("claims")).filter("claims > 1"))
        clashes = stage(drawn.join(holders, "surrogate").filter(
            "holder.attempt != attempt or holder.kind != kind or holder.entity != entity").select("kind", "entity"),
            "surrogate-clashes")
        if clashes.isEmpty():
            return drawn.filter("attempt > 0").select("kind", "entity", "attempt")
        attempts = (drawn.join(clashes.withColumn("again", F.lit(1)), ["kind", "entity"], "left")
                    .select("kind", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_entities``.

    Texts without entities, NULL and empty ones come back unchanged.  Repeated rows get equal results.  A column of
    ``docs`` named ``n_entities`` is replaced.
    """
    secret = key.encode()

    def entities_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(content, kind, identity(kind, found))
                    for content, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for parts in find_entities(text.as_py()) for _, _, kind, found in parts}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ([], [], []), (pa.int64(), pa.string(), pa.string()))],
                ["content", "kind", "entity"])

    content = F.xxhash64("text")
    found = stage(docs.select(content.alias("content"), "text")
                  .mapInArrow(entities_of, "content long, kind string, entity string"), "found-entities")
    redrawn = _distinct_surrogates(found.select("kind", "entity").distinct(), secret)
    # few texts hold an entity that was drawn again; written out, so that its size tells Spark how to join
    exceptions = stage(found.distinct().join(redrawn, ["kind", "entity"]).groupBy("content")
                       .agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias("redrawn")), "redrawn-entities")

    @F.pandas_udf("text string, n_entities int")
    def rewrite(texts, redrawn):
        import pandas as pd

        done = []
        for text, rows in zip(texts, redrawn):
            attempts = {(r["kind"], r["entity"]): r["attempt"] for r in (rows if rows is not None else ())}
            entities, pieces, last = find_entities(text), [], 0
            for start, end, kind, written in (part for parts in entities for part in parts):
                entity = identity(kind, written)
                surrogate = draw(secret, kind, entity, attempts.get((kind, entity), 0))
                pieces += [text[last:start], write_like(written, surrogate, kind)]
                last = end
            done.append(("".join(pieces) + text[last:] if entities else text, len(entities)))
        return pd.DataFrame(done, columns=["text", "n_entities"])

    out = [c for c in docs.columns if c != "n_entities"]
    return (docs.select(F.struct(*out).alias("row"), content.alias("content")).join(exceptions, "content", "left")
            .select("row", rewrite("row.text", "redrawn").alias("new"))
            .select(*[F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in out], "new.n_entities"))
