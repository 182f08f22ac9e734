"""Names, addresses and numbers are made up for the tests."""

import re

from lakeloom.llm import surrogates

TEXTS = [
    "Mail Ann.Lee7@corp.org or ann.lee7@corp.org. Mr. John Smith and Mrs Smith met Frau Anna Braun.",
    "Call +49 30 1234567, pay with 4111 1111 1111 1111 from 10.0.0.17. Mr. Smith agreed.",
    "господин Иван Петров и госпожа Петров", None, "", "nothing personal, version 1.2.3", "nothing personal, version 1.2.3",
]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(docs, key="k"):
    return {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, key).collect()}


def test_surrogates_keep_kind_format_and_reference(make_docs):
    found = replaced(make_docs(TEXTS))
    first, second, third = (found[i]["text"] for i in range(3))
    mail, again = re.findall(r"[\w.]+@[\w.]+\w", first)
    assert mail == again and re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d@\w+\.example\.\w+", mail)
    smith = re.search(r"Mr\. \w+ (\w+)", first)[1]
    assert f"Mrs {smith} " in first and f"Mr. {smith} agreed" in second and smith != "Smith"
    assert re.search(r"Call \+\d\d \d\d \d{7}, pay", second)
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", second)[0]
    assert luhn(card) and card != "4111 1111 1111 1111"
    assert re.fullmatch(r"господин [А-я]+ ([А-я]+) и госпожа \1", third) and "Петров" not in third
    assert not re.search("Smith|Lee|Braun|1234567|10\\.0\\.0\\.17", first + second)
    assert [found[i]["text"] for i in range(3, 7)] == TEXTS[3:]
    assert [found[i]["n_replaced"] for i in range(7)] == [5, 4, 2, 0, 0, 0, 0]


def test_phone_formats(make_docs):
    numbers = ["+14155550123", "4155550123", "+33 1 23 45 67 89", "01 23 45 67 89", "+1 (017) 555-7713", "+7 495 123-45-67", "+91 98765 43210", "+44 (0)20 7946 0958"]
    dates = "on 2024-01-12 10:30, 12.01.2024 or 12-01-24 10:30, for 1234567 or 1234567890.25"
    found = replaced(make_docs([f"Call {n}, please" for n in numbers] + [dates]))
    for i, number in enumerate(numbers):
        text = found[i]["text"]
        assert number not in text and found[i]["n_replaced"] == 1
        assert re.sub("[0-9]", "0", text) == re.sub("[0-9]", "0", f"Call {number}, please")
    assert found[len(numbers)]["text"] == dates


def test_whole_names_and_their_further_mentions(make_docs):
    texts = [
        "Mr. John Smith called. Smith agreed, John's wife too. SMITH! Smithfield stayed. The Smiths left.",
        "Mr John Adam Smith, Mrs Smith-Jones and Dr. John Smith. Jones met John Smith.",
        "Herr Prof. Dr. Karl von Braun-Lutz; Mr. J. R. O'Brien's house. O'Brien and Karl.",
    ]
    found = {i: r["text"] for i, r in replaced(make_docs(texts)).items()}
    smith, john = re.search(r"^Mr\. (\w+) (\w+) called", found[0]).groups()[::-1]
    assert found[0] == texts[0].replace("Smithfield", "#").replace("Smith", smith).replace("John", john).replace("SMITH", smith.upper()).replace("#", "Smithfield")
    adam, jones = re.search(rf"^Mr {john} (\w+) {smith}, Mrs {smith}-(\w+) ", found[1]).groups()
    assert found[1] == texts[1].replace("Smith", smith).replace("John", john).replace("Adam", adam).replace("Jones", jones)
    assert re.fullmatch(r"Herr Prof\. Dr\. (\w+) von \w+-\w+; Mr\. \w+ \w+ (\w+)'s house\. \2 and \1\.", found[2])
    assert not re.search("Karl|Braun|Lutz|Brien", found[2])


def test_people_of_one_family_name_keep_apart(make_docs):
    given = [a + b for a in ("Ka", "Lo", "Mi", "Nu", "Pe") for b in ("ran", "bert", "lo", "tas", "vin")]
    found = replaced(make_docs([f"Mr. {name} Smith" for name in given]))
    assert len({r["text"] for r in found.values()}) == len(given)


def test_names_without_a_title_streets_accounts_and_identity_numbers(make_docs):
    text = "Contact John Smith, 12 Main Street, SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00. Hauptstraße 7 is where John lives."
    found = replaced(make_docs([text]))[0]
    assert not re.search("John|Smith|Main|078|1120|3704|0532|Haupt", found["text"]) and found["n_replaced"] == 6
    form = r"Contact (\w+) \w+, \d\d \w+ Street, SSN \d{3}-\d\d-\d{4}, IBAN (DE\d\d(?: \d{4}){4} \d\d)\. \w+straße \d is where \1 lives\."
    account = re.fullmatch(form, found["text"])[2].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_blanks_and_line_ends_within_names(make_docs):
    texts = ["Mr. John\nSmith came.", "Mr.  Adam Cole came.", "Ask Mr. Cole\nHello there", "Mary\u00a0Jones came."]
    found = {i: r["text"] for i, r in replaced(make_docs(texts)).items()}
    assert re.fullmatch(r"Mr\. \w+\n\w+ came\.", found[0]) and re.fullmatch(r"Mr\.  \w+ \w+ came\.", found[1])
    assert re.fullmatch(r"Ask Mr\. \w+\nHello there", found[2]) and re.fullmatch("\\w+\u00a0\\w+ came\\.", found[3])
    assert not re.search("John|Smith|Adam|Cole|Mary|Jones", "".join(found.values()))


def test_everyday_words_stay_unless_they_mean_the_person(make_docs):
    found = replaced(make_docs(["Mr Will May came. In May, Will we go? May 5. Then May said no to Will's plan."]))[0]["text"]
    will, may = re.match(r"Mr (\w+) (\w+) came", found).groups()
    assert found == f"Mr {will} {may} came. In May, Will we go? May 5. Then {may} said no to {will}'s plan." and "May" != may


def test_the_key_stays_out_of_the_plan(spark, monkeypatch):
    plans, write = [], surrogates.stored
    monkeypatch.setattr(surrogates, "stored", lambda df, label: plans.append(df._jdf.queryExecution().toString()) or write(df, label))
    surrogates.assign_surrogates(spark.sql("select 'phone' as kind, '12345678' as value"), "made-up-key").collect()
    assert len(plans) > 1 and "made-up-key" not in "".join(plans)


def test_the_key_decides(make_docs):
    docs = make_docs(TEXTS[:1])
    assert replaced(docs)[0]["text"] == replaced(docs)[0]["text"] != replaced(docs, "other")[0]["text"]


def test_entities_never_share_a_surrogate(spark):
    entities = spark.range(40).selectExpr("'phone' as kind", "lpad(cast(id as string), 2, '0') as value")
    found = surrogates.assign_surrogates(entities, "k").toPandas()
    assert found["surrogate"].is_unique and len(found) == 40
    assert not set(found["surrogate"]) & set(found["value"])


def test_no_documents(make_docs):
    assert surrogates.replace_personal_data(make_docs([]), "k").count() == 0
