"""Credentials left in documents: candidates by pattern, false positives removed by a random forest.  DataFrame functions only."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names that call a value a credential.
NAMES = r"(?i:api.?key|secret(?:.?key)?|token|passw(?:or)?d|passphrase|pwd|credentials?|auth(?:orization)?|private.?key|access.?key|bearer)"
#: A name and the sign that gives it a value, also as ``"name":``, ``['name'] =`` or ``**name:**``; and the scheme before some values.
ASSIGNED = NAMES + r"""["'`\])*\\]{0,3}[ \t]*+(?:=>|:=|=|:)(?:\*\*)?+[ \t]*+"""
SCHEME = r"(?:(?i:basic|bearer|token) +)?+"
#: A value without quotes ends at a blank, a quote, a tag or the next ``&name=``; marks that may also end a sentence count if more follows them.
BARE = r"""[^\s"'`](?:[^\s"'`.,;:)\]}&<>]++|["'`](?=[A-Za-z0-9])|(?![&,;][A-Za-z_][A-Za-z0-9_.-]{0,40}[=:]|<[/A-Za-z!])[.,;:)\]}&<>]++(?=[^\s"'`]))*+"""
#: 16 or more characters of keys, with a digit among them, that don't go on before or after and hold no credential's name with a value.
LONG = (
    r"(?<![A-Za-z0-9_+/.~-])(?=[A-Za-z_+/.~-]*+[0-9])(?=[A-Za-z0-9_+/.~-]{16})"
    rf"(?![A-Za-z0-9_+/.~-]*?{ASSIGNED}[^\s])[A-Za-z0-9_+/.~-]++(?:={{1,2}}(?![A-Za-z0-9_+/=.~-]))?+"
)


def quoted(quote: str) -> str:
    """Two groups: the opening quote with a scheme, and what stands on the line up to the closing quote."""
    return rf"({quote}{SCHEME})((?!{quote})[^{quote}\\\r\n]*+(?:\\.[^{quote}\\\r\n]*+)*+)(?={quote})"


#: The password in an address, and the lines of a private key: each two groups, what stands before and the value.
IN_ADDRESS = r"""(://[^\s/:@"'<>]{0,60}:)([^\s/@"'<>]{1,200})(?=@)"""
KEY_BLOCK = r"(-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----)([A-Za-z0-9+/=\s\\]++)(?=-----END)"
#: Any value given to a credential's name, private keys, passwords in addresses, and long keys anywhere.
CANDIDATE = rf"""({ASSIGNED})(?!["'`]?+-----BEGIN)(?:{quoted('"')}|{quoted("'")}|{quoted("`")}|(["'`]?+{SCHEME})({BARE}))|{KEY_BLOCK}|{IN_ADDRESS}|({LONG})"""
BEFORE_VALUE, VALUE = "$1$2$4$6$8$10$12", "$3$5$7$9$11$13$14"
NEIGHBOUR_CHARS = 40
REPLACEMENT = "[secret removed]"
TREES, DEPTH, SEED = 30, 6, 23

#: Names before a value that call it a credential, and names of harmless values that look alike.
CREDENTIAL_NAMES = NAMES + r"[^A-Za-z0-9]{0,20}(?:(?i:basic|bearer|token) +)?$"
HARMLESS_NAMES = r"(?i)(commit|revision|sha.?[0-9]*|md5|checksum|digest|hash|uuid|etag|version|build|file|path|url|see|example)[^A-Za-z0-9]{0,6}$"
#: How the keys of well-known services begin, and signed web tokens.
ISSUED = r"^(?:gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|AKIA|ASIA|AIza|sk-|[prs]k_(?:live|test)_|npm_|pypi-|hf_|SG\.|eyJ[A-Za-z0-9_-]+\.)"
#: Values that stand for another: variables, templates, masks and literals of code.
PLACEHOLDER = r"^(?:[$%#]?[{<(\[].*|\$[A-Z_]+|%[A-Z_]+%|[*xX.•_?-]+|(?i:none|null|nil|true|false|undefined|string|str|bytes|int|required|optional|changeme|redacted))$"
#: Calls and look-ups in code.
CODE = r"^[A-Za-z_][A-Za-z0-9_]*(?:(?:\.|->|::)[A-Za-z_][A-Za-z0-9_]*)*(?:[(\[].*|;)?$"
#: Frequent parts of names in code and file paths.
DICTIONARY = (
    "access account action admin agent archive array base blob build cache chart class client cloud code common config connect "
    "console content control count create data date default delete demo dist document domain download element email entry error event "
    "example factory field file filter format frame function global group handler header home host html http image import index info "
    "input install instance item java json key lang last layer library license line linux list load local login main manager master "
    "message method model module name network node number object option order output package page param password path placeholder "
    "plugin point port print process product profile project provider public python query read record release remote replace report "
    "request resource response result root route sample schema script search secret security server service session setting share "
    "site size source spark start state static status storage store stream string style system table target task template test text "
    "thread time title token tool type update upload user util value version view web window word work write your"
)


def features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    size = F.length(value)
    return {
        "length": size,
        # Changes between lower case, capitals, digits and the rest.
        "transitions": F.regexp_count(value, F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]")) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY.split(), key=len, reverse=True)), "")) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "letters": F.regexp_count(value, F.lit("[A-Za-z]")) / size,
        "path_marks": F.regexp_count(value, F.lit(r"[/.]")) / size,
        "after_slash_or_at": (before.rlike(r"[/@\\]$") | after.startswith("@")).cast("int"),
        "credential_name": before.rlike(CREDENTIAL_NAMES).cast("int"),
        "harmless_name": before.rlike(HARMLESS_NAMES).cast("int"),
        "quoted": (before.rlike("[\"'`]$") & after.rlike("^[\"'`]")).cast("int"),
        "assigned": before.rlike(f"{ASSIGNED}[\"'`]?{SCHEME}$").cast("int"),
        "issued": value.rlike(ISSUED).cast("int"),
        "in_address": (before.rlike(r"://[^\s/:@]*:$") & after.startswith("@")).cast("int"),
        "key_block": before.rlike("PRIVATE KEY-----$").cast("int"),
        # Instead of a key: words that say so, or one character over and over.
        "stand_in": value.rlike(r"(?i)x{5}|\*{3}|\.{3}|your|example|^<?(?:pass(?:word)?|pwd|secret|token)>?$|^[$%{<]").cast("int"),
        "placeholder": value.rlike(PLACEHOLDER).cast("int"),
        "code": value.rlike(CODE).cast("int"),
        "call": value.rlike(r"^[A-Za-z_][A-Za-z0-9_.]*[(\[]").cast("int"),
        "blanks": F.regexp_count(value, F.lit(" ")) / size,
        # Words after a value without quotes make it part of a sentence.
        "goes_on": after.rlike(r"^[.,;:)]* +\S").cast("int"),
    }


def pick(salt: str | int, *of: Column | str) -> Column:
    """One of the values, by the row's id."""
    return F.element_at(F.array(*(x if isinstance(x, Column) else F.lit(x) for x in of)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(of))).cast("int") + 1)


def example_findings(spark: SparkSession, rows: int = 6_000) -> DataFrame:
    """Labelled findings to start with, made up by rule: value, before, after, label (1: a real credential).

    Random keys under credential names are real; the same keys under the names
    of checksums, and paths, identifiers, addresses, numbers and placeholders
    anywhere, are not.  Reviewed findings with these columns can replace them.
    """
    key = lambda salt: F.sha2(F.concat("id", F.lit(salt)), 256)
    coded = F.base64(F.unhex(key("b")))
    words = lambda salt: pick(salt, *DICTIONARY.split()[::3])
    keys = pick("kind", F.substr(key("a"), F.lit(1), F.lit(40)), F.substr(key("a"), F.lit(1), F.lit(32)), F.regexp_replace(F.substr(coded, F.lit(1), F.lit(40)), "[^A-Za-z0-9]", "7"), F.concat(pick("lead", "key_live_", "tk-", "pat_"), F.substr(coded, F.lit(1), F.lit(30))), F.concat(key("c"), F.lit("")))
    number = F.pmod(F.xxhash64("id"), F.lit(10**16)).cast("string")
    harmless = pick(
        "harmless",
        F.concat(words(1), F.lit("/"), words(2), F.lit("/"), words(3), F.lit("-1.2."), F.substr(number, F.lit(1), F.lit(1)), F.lit(".jar")),
        F.concat(words(1), F.initcap(words(2)), F.initcap(words(3)), F.substr(number, F.lit(1), F.lit(2)), F.initcap(words(4))),
        F.concat(words(1), F.lit(".92mail"), F.substr(number, F.lit(1), F.lit(1)), F.lit(".example.com")),
        F.lpad(number, 16, "4"),
        F.concat(F.lit("your_"), words(1), F.lit("_key_here_123")),
        F.concat_ws("-", F.lit("2021-03-04"), words(1), words(2), words(3)),
    )
    credential = F.concat(pick("name", "api_key", "apiKey", "SECRET", "token", "password", "auth_token", "access-key", "client_secret"), pick("sign", " = ", ": ", "=", " => "))
    other = F.concat(pick("other", "commit ", "sha256:", "checksum ", "md5 = ", "uuid: ", "etag ", "see ", "build "))
    quote = pick("quote", "\"", "'", "")
    prose = pick("prose", " and ", " of the ", ". ", ", ", "\n")
    kind = F.pmod(F.xxhash64("id", F.lit("label")), F.lit(10))
    made = spark.range(rows).select(
        F.when(kind < 6, keys).otherwise(harmless).alias("value"),
        F.when(kind < 4, F.concat(credential, quote)).when(kind < 6, other).when(kind < 7, F.concat(credential, quote)).otherwise(prose).alias("before"),
        F.when((kind < 4) | (kind == 6), quote).otherwise(" ").alias("after"),
        (kind < 4).cast("double").alias("label"),
    )
    return made.filter("length(value) >= 16").union(example_assignments(spark, rows)).union(example_keys(spark, rows // 2))


def example_keys(spark: SparkSession, rows: int) -> DataFrame:
    """Labelled keys that need no name, made up by rule like the other findings.

    Keys with the beginnings of well-known services, signed web tokens, private
    keys and passwords in addresses are real; stand-ins in their places are not,
    and neither are checksums and ids in the same sentences.
    """
    digest = lambda salt: F.sha2(F.concat("id", F.lit(salt)), 256)
    coded = lambda salt, size: F.substr(F.translate(F.base64(F.unhex(F.concat(digest(salt), digest(salt + "2")))), "+/=", "aZ7"), F.lit(1), F.lit(size))
    token = F.concat(F.lit("eyJ"), coded("a", 30), F.lit(".eyJ"), coded("b", 50), F.lit("."), coded("c", 43))
    lead = pick("lead", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "AIza", "sk-", "sk_live_", "npm_", "hf_")
    amazon = F.concat(pick("amazon", "AKIA", "ASIA"), F.upper(F.substr(digest("d"), F.lit(1), F.lit(16))))
    prose = pick("prose", " and ", " of the ", ". ", ", ", "\n", "key is ", "Use ", "= ", "(", "\"", "id: ")
    follows = pick("follows", " ", "\n", ". ", ")", "\"", "", " to ")
    address = F.concat(pick("scheme", "db", "https", "redis", "ftp"), F.lit("://"), pick("user", "admin", "app", "", "root"), F.lit(":"))
    block = F.concat(F.lit("-----BEGIN "), pick("sort", "", "RSA ", "EC "), F.lit("PRIVATE KEY-----"))
    short = F.concat(F.substr(digest("e"), F.lit(1), (F.pmod("id", F.lit(9)) + 3).cast("int")), pick("mark", "", "!", "$", "-", "K"), coded("f", 4))
    stand_in = pick("stand_in", "password", "pass", "<password>", "${PASSWORD}", "****", "xxxxxxxx", "your_password")
    kind = F.pmod(F.xxhash64("id", F.lit("keys")), F.lit(12))
    return spark.range(rows).select(
        F.when(kind < 3, F.concat(lead, coded("g", 36))).when(kind == 3, amazon).when(kind == 4, token).when(kind == 5, F.concat(F.lit("\n"), coded("h", 64), F.lit("\n"), coded("i", 64), F.lit("\n")))
        .when(kind < 8, short).when(kind == 8, stand_in).when(kind == 9, F.concat(lead, pick("mask", "xxxxxxxxxxxxxxxx1", "your_token_here_1", "EXAMPLE_EXAMPLE_1"))).otherwise(F.substr(digest("j"), F.lit(1), pick("size", 32, 40, 64))).alias("value"),
        F.when(kind == 5, block).when((kind > 5) & (kind < 9), address).otherwise(prose).alias("before"),
        F.when(kind == 5, F.lit("-----END ")).when((kind > 5) & (kind < 9), F.concat(F.lit("@"), pick("host", "localhost", "db.internal", "10.0.0.1"))).otherwise(follows).alias("after"),
        (kind < 8).cast("double").alias("label"),
    )


def example_assignments(spark: SparkSession, rows: int) -> DataFrame:
    """Labelled values of any length and kind under credential names, made up by rule like the other findings.

    Passwords, passphrases and keys are real; variables, calls, placeholders,
    literals, counts and words of a sentence are not.
    """
    letters = lambda salt, size: F.substr(F.translate(F.sha2(F.concat("id", F.lit(salt)), 256), "0123456789", "ghiklmnoru"), F.lit(1), size)
    size = lambda salt, least, most: (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(most - least + 1)) + least).cast("int")
    number = lambda salt, least, most: F.substr(F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**12)).cast("string"), 12, "7"), F.lit(1), size(salt + "n", least, most))
    word = lambda salt: pick(salt, *DICTIONARY.split())
    mixed = F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat("id", F.lit("mixed")), 256))), "[^A-Za-z0-9]", "")
    sign = lambda salt: pick(salt, "!", "$", "#", "@", "%", "&", "*", "?", "^", "-", "_", "+")
    real = pick(
        "real",
        F.concat(F.initcap(letters("a", size("a", 3, 8))), number("a", 1, 4), pick("end", "", sign("end"))),
        F.concat(F.initcap(word("a")), number("b", 2, 4), pick("end", "", sign("end"))),
        F.concat(letters("b", size("b", 2, 6)), sign("a"), F.substr(mixed, F.lit(1), size("c", 3, 8)), sign("b"), number("c", 1, 3)),
        F.concat(F.initcap(letters("b", size("b", 2, 6))), number("d", 1, 1), letters("c", size("c", 1, 4)), number("e", 1, 1), letters("d", size("d", 1, 4)), number("f", 1, 1)),
        F.substr(mixed, F.lit(1), size("d", 8, 40)),
        F.substr(F.regexp_replace(mixed, "[0-9]", ""), F.lit(1), size("e", 10, 32)),
        F.concat(letters("c", size("f", 3, 9)), sign("c"), letters("d", size("g", 3, 9))),
        number("g", 6, 12),
    )
    # Letters alone are real in quotes or at a line's end.
    plain = pick("plain", letters("e", size("h", 6, 14)), F.upper(letters("e", size("h", 8, 20))))
    phrase = F.concat_ws(" ", *(letters(x, size(x, 3, 8)) for x in ("p", "q", "r", "s")))
    harmless = pick(
        "harmless",
        word("b"),
        F.concat(word("b"), pick("join", "_", ".", "-"), word("c")),
        F.concat(word("b"), F.initcap(word("c")), pick("more", "", F.initcap(word("d")))),
        F.concat(pick("call", "get", "os.environ", "config", letters("h", size("k", 3, 8))), pick("join", "_", "."), pick("called", word("b"), letters("i", size("l", 3, 8))), pick("open", "(", "[", "()", "(self")),
        F.concat(pick("open", "${", "<", "{{", "{", "$("), pick("own", "", "your-", "MY_"), word("b"), pick("open", "}", ">", "}}", "}", ")")),
        F.concat(F.lit("$"), F.upper(word("b"))),
        pick("mask", "****", "********", "xxxxxxxx", "...", "-", "XXXX"),
        pick("literal", "None", "null", "true", "false", "string", "str", "undefined", "required", "optional"),
        number("h", 1, 4),
        F.concat(pick("own", "your_", "my-", "the_"), word("b"), pick("join", "_", "-"), pick("here", "here", "key", "token")),
        F.concat_ws(" ", F.initcap(word("b")), pick("your", "your", "the", "a new"), word("c"), word("d")),
    )
    sentence = pick("sentence", letters("f", size("i", 1, 10)), F.initcap(letters("f", size("i", 2, 10))), word("e"))
    kind = F.pmod(F.xxhash64("id", F.lit("assigned")), F.lit(12))
    quote, line_end = pick("quote", "\"", "'", ""), pick("line", "\n", "", "\r\n")
    marks = F.when(kind == 6, pick("marks", "\"", "'")).when(kind == 7, "").when(kind == 11, "").otherwise(quote)
    follows = F.when(marks != "", F.concat(marks, pick("next", "", "\n", ",", " ", ")", " and more"))).when(kind == 11, F.concat(pick("stop", "", ",", "."), F.lit(" "), letters("g", size("j", 2, 9)))).when(kind == 7, line_end)
    name = pick("name", "api_key", "API_KEY", "apiKey", "SECRET_KEY", "token", "password", "Password", "DB_PASSWORD", "pwd", "\"password\"", "client_secret")
    return spark.range(rows).select(
        F.when(kind < 6, real).when(kind == 6, pick("phrase", phrase, plain)).when(kind == 7, plain).when(kind < 11, harmless).otherwise(sentence).alias("value"),
        F.concat(name, pick("sign", " = ", ": ", "=", " => ", ":"), marks).alias("before"),
        F.coalesce(follows, pick("next", line_end, F.concat(F.lit(" "), letters("g", size("j", 2, 9))))).alias("after"),
        (kind < 8).cast("double").alias("label"),
    )


def fit(findings: DataFrame) -> PipelineModel:
    """A forest over the features of labelled findings."""
    columns = features(F.col("value"), F.col("before"), F.col("after"))
    rows = findings.select("label", *(c.cast("double").alias(name) for name, c in columns.items()))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(columns), outputCol="features"), forest]).fit(rows)
    # A fitted forest holds on to the session, which can't be sent to tasks once it has observed a query; a copy doesn't.
    return model.copy()


def findings(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """One row for each credential: doc_id, start (characters before it), value, before, after, score.

    Every text is cut at its candidates, which gives each its neighbours without
    copying the text, however long it is.  Null and empty texts have none;
    repeated rows report each; no documents give no rows.
    """
    mark = "\x01"
    parts = F.split(F.regexp_replace(F.replace("text", F.lit(mark), F.lit(" ")), CANDIDATE, f"{BEFORE_VALUE}{mark}{VALUE}{mark}"), mark)
    cut = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), parts.alias("parts")).filter(F.size("parts") > 1)
    # Neighbours reach over other candidates, of which some are ordinary words.
    ends = lambda i, *at: F.concat_ws("", *(F.right(F.get("parts", i * 2 + k), F.lit(NEIGHBOUR_CHARS)) for k in at))
    begins = lambda i, *at: F.concat_ws("", *(F.left(F.get("parts", i * 2 + k), F.lit(NEIGHBOUR_CHARS)) for k in at))
    # Parts 0, 2, 4 ... are text, the others candidates.
    around = lambda i: F.struct(
        (i * 2 + 1).alias("part"),
        F.get("parts", i * 2 + 1).alias("value"),
        F.right(ends(i, -2, -1, 0), F.lit(NEIGHBOUR_CHARS)).alias("before"),
        F.left(begins(i, 2, 3, 4), F.lit(NEIGHBOUR_CHARS)).alias("after"),
        F.length(F.get("parts", i * 2)).cast("long").alias("gap"),
    )
    numbers = F.sequence(F.lit(0), F.expr("size(parts) div 2").cast("int") - 1)
    found = cut.select("doc_id", "row", F.inline(F.transform(numbers, around)))
    to_here = Window.partitionBy("row").orderBy("part")
    placed = found.withColumn("start", F.sum(F.col("gap") + F.length("value")).over(to_here) - F.length("value"))
    columns = features(F.col("value"), F.col("before"), F.col("after"))
    scored = model.transform(placed.select("doc_id", "start", "value", "before", "after", *(c.cast("double").alias(name) for name, c in columns.items())))
    return scored.select("doc_id", "start", "value", "before", "after", F.get(vector_to_array("probability"), F.lit(1)).alias("score")).filter(F.col("score") >= threshold)


def remove_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """The documents with every credential replaced; n_chars, if there is one, follows the text.

    Findings are matched to documents by their text, so rows with a null or
    repeated doc_id are cleaned like any other.  Each is replaced at its place
    only: a short password can be part of other words.
    """
    own, key = "credentials in this text", "hash of this text"  # names that no input has
    digest = F.sha2("text", 256)
    found = findings(docs.select(digest.alias("doc_id"), "text"), model, threshold)
    places = found.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.length("value")).alias("end")))).alias(own))
    marked = docs.withColumn(key, digest).join(places, key, "left")
    # The text from the end of one credential to the start of the next.
    end_before = lambda i: F.coalesce(F.get(own, i - 1)["end"], F.lit(0)).cast("int")
    kept = F.transform(own, lambda place, i: F.substr("text", end_before(i) + 1, place["start"].cast("int") - end_before(i)))
    rest = F.substr("text", F.element_at(own, -1)["end"].cast("int") + 1)
    clean = F.array_join(F.concat(kept, F.array(rest)), REPLACEMENT)
    changed = marked.withColumn("text", F.when(F.col(own).isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(own).isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return changed.select(docs.columns)
