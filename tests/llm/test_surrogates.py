import re

from adfunnel.llm.surrogates import choose_surrogates, replace_private_data


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(docs, key="k"):
    return {r.row.doc_id: r.text for r in replace_private_data(docs, key).collect()}


# All personal data here is made up for the test.
def test_values_keep_their_kind_and_form(docs_of):
    out = replaced(docs_of([
        (1, "Mail ann.34@mail7.site.com, call +1 (017) 555-7713."), (2, "ip 97.51.17.173. token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\""),
        (3, "card 4111 1111 1111 1111 and 4845168114407329"), (4, "ids 123-45-6789"), (5, "Mr. John Smith met Mrs Smith and господин Иван Петров")]))
    assert re.fullmatch(r"Mail [a-z]{3}\.\d\d@[a-z]{8}\.example, call \+1 \(\d{3}\) \d{3}-\d{4}\.", out[1]) and "555-7713" not in out[1]
    ip, token = re.fullmatch(r'ip ([\d.]+)\. token = "([0-9a-f]{40})"', out[2]).groups()
    assert ip != "97.51.17.173" and all(0 <= int(o) < 256 for o in ip.split(".")) and token[:4] != "04db"
    first, second = re.fullmatch(r"card (4\d{3} \d{4} \d{4} \d{4}) and (4\d{15})", out[3]).groups()
    assert luhn(first) and luhn(second) == luhn("4845168114407329") and first != "4111 1111 1111 1111"
    assert re.fullmatch(r"ids 9\d\d-\d\d-\d{4}", out[4])
    man, family, woman, other = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) and господин (.*)", out[5]).groups()
    assert man.endswith("rd") and family == woman and family != "Smith" and re.fullmatch("[А-Яа-я]+слав [А-Яа-я]+енко", other)


def test_equal_values_stay_equal_across_documents_and_punctuation(docs_of):
    out = replaced(docs_of([(1, "+1 (017) 555-7713"), (2, "x +1 017 555 7713"), (3, "Ann@Site.com"), (4, "ann@site.com ann@site.com")]))
    digits = lambda t: re.sub(r"\D", "", t)
    assert digits(out[1]) == digits(out[2])
    assert out[4] == f"{out[3]} {out[3]}"


def test_secrets_in_any_case(docs_of):
    secret = "a1b2c3d4e5f6a7b8" * 2  # made up, without two neighbouring digits
    out = replaced(docs_of([(1, secret), (2, f'TOKEN = "{secret.upper()}"'), (3, secret.capitalize())]))
    assert re.fullmatch("[0-9a-f]{32}", out[1]) and out[1] != secret
    assert out[2] == f'TOKEN = "{out[1].upper()}"' and out[3].lower() == out[1]


def test_all_names_of_a_person_and_later_mentions(docs_of):
    docs = docs_of([(1, "Dr. John Adam Smith came. Later Smith left, and Smith's dog, not Smithson. Adam!"), (2, "Smith without a title"), (3, "Prof. J. R. O'Brien's car. O'Brien")])
    result = {r.row.doc_id: r for r in replace_private_data(docs, "k").collect()}
    names = re.fullmatch(r"Dr\. (\w+) (\w+) (\w+) came\. Later (\w+) left, and (\w+)'s dog, not Smithson\. (\w+)!", result[1].text).groups()
    assert names[2] == names[3] == names[4] != "Smith" and names[1] == names[5] != "Adam" and names[0] != "John"
    assert result[1].n_replaced == 4 and result[2].text == "Smith without a title"
    first, again = re.fullmatch(r"Prof\. J\. R\. (\w+)'s car\. (\w+)", result[3].text).groups()
    assert first == again


def test_different_values_stay_different_in_a_narrow_form(spark):
    values = [("email", f"{a}{d}@site.com") for a in "abcdefgh" for d in range(10)] + [("ip", f"10.0.{i}.{j}") for i in range(20) for j in range(20)]
    values += [("m latin", f"name{i}") for i in range(1500)]
    chosen = choose_surrogates(spark.createDataFrame(values, "kind string, value string"), "k").collect()
    assert {(r.kind, r.value) for r in chosen} == set(values) and len(chosen) == len(values)
    assert len({(r.kind, r.surrogate.lower()) for r in chosen}) == len(values)
    assert not {(r.kind, r.surrogate.lower()) for r in chosen} & set(values)


def test_the_key_decides(docs_of):
    docs = docs_of([(1, "ann@site.com")])
    assert replaced(docs, "a") == replaced(docs, "a") != replaced(docs, "b")


def test_other_texts_are_unchanged(spark, docs_of):
    texts = [None, "", "No data, version 2.0 of 2024, 3.14159, 1.2.3, a@b", "Drop 12 of 345-67", "long text " * 30_000, "Mr and Mrs"]
    docs = docs_of([*enumerate(texts), (1, ""), (None, "x@y.com"), (None, "x@y.com")])
    result = replace_private_data(docs, "k").collect()
    assert len(result) == docs.count()
    for r in result:
        assert r.text == r.row.text if r.row.doc_id is not None else (r.text != "x@y.com" and r.n_replaced == 1)
    assert replace_private_data(docs_of([]), "k").count() == 0
    clash = spark.createDataFrame([("x@y.com", "f", "p")], "text string, found string, parts string")
    assert replace_private_data(clash, "k").first().row.found == "f"


def test_titles_plain_names_and_long_numbers(spark, docs_of):
    # made-up people
    texts = ["Dr. John Smith came. Mr. John Smith left.", "Contact Maria Lopez at noon or Peter Hall.", "At 1700000000000 it began.", "Mrs. Kim Day and Mr. Kim Day"]
    out = {r.row.doc_id: r.text for r in replace_private_data(docs_of(list(enumerate(texts))), "key").collect()}
    first, again = re.fullmatch(r"Dr\. (\w+ \w+) came\. Mr\. (\w+ \w+) left\.", out[0]).groups()
    assert first == again and "John" not in out[0] and "Smith" not in out[0]
    woman, man = re.fullmatch(r"Contact (\w+) \w+ at noon or (\w+) \w+\.", out[1]).groups()
    assert woman.endswith("lina") and man.endswith("rd")
    assert out[2] == texts[2]
    assert re.fullmatch(r"Mrs\. \w+lina (\w+) and Mr\. \w+rd \1", out[3])
