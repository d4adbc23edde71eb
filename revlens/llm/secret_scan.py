"""Finding credentials in texts, with a random forest to drop false positives.

A pattern finds strings that could be keys, tokens or passwords.  The forest
judges each by its length, its changes of character kind, how much of it is
dictionary words, whether it looks like a path, and the words around it.
Everything runs as DataFrame expressions and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import let

# Parts of names that speak of credentials: long ones anywhere, short ones only as a whole part,
# so that "monkey" and "tokenizer" are no keys or tokens.
CREDENTIAL_NAME = (r"(?:(?i:passw|passphrase|passcode|secret|credential|api_?key|access_?key)"
                   r"|(?<![A-Za-z])(?:pass|pwd?|key|token)s?(?![a-z])"
                   r"|(?<![A-Za-z])(?:PASS|PWD?|KEY|TOKEN)S?(?![A-Za-z])|(?:Pass|Pwd?|Key|Token)s?(?![a-z]))")
# What precedes a value given to such a name, as in DB_PASS= or "api_key": .
NAMED = rf"""{CREDENTIAL_NAME}[\w.-]{{0,30}}["']?\]?[ \t]{{0,3}}(?:=>|[:=]{{1,2}}|>)[ \t]{{0,3}}"""
# What precedes the password of a URL.
IN_URL = r"""://[^\s/:@"']{0,100}:"""
# What precedes the password of a command's user option, as in curl -u name:password.
IN_COMMAND = r"""[ \t](?:-u|--user)[ \t=]{1,2}["']?[^\s:@/"']{1,60}:"""
_KEY = "[A-Za-z0-9+/_-]"
# The password of a URL, a quoted or bare value given to such a name, or sixteen or more key characters.
# The short look behind comes first because it rules out most places at little cost.
CANDIDATE = (rf"""(?<=:)(?<={IN_URL})[^\s/"']+(?=@)|(?<=:)(?<={IN_COMMAND})[^\s"']+"""
             rf"""|(?<=[:=> \t]")(?<={NAMED}")[^"\r\n]+|(?<=[:=> \t]')(?<={NAMED}')[^'\r\n]+"""
             rf"""|(?<=[:=>][ \t]{{0,3}})(?<={NAMED})(?:(?!</)[^\s"'])*(?!</)[^\s"',;:=]"""
             rf"""|(?<!{_KEY})(?=[+/_-]*[A-Za-z0-9]){_KEY}{{16,}}(?:={{1,2}}(?![\w"'=]))?""")

# Words that names, paths and placeholders are made of, known besides those of the texts themselves.
DICTIONARY = ("access", "account", "admin", "api", "build", "change", "client", "config", "data", "demo",
              "default", "dummy", "example", "fake", "file", "foo", "bar", "here", "home", "image", "index",
              "insert", "key", "main", "model", "name", "none", "null", "page", "password", "path", "public",
              "replace", "sample", "secret", "server", "service", "site", "source", "static", "test", "this",
              "token", "user", "value", "version", "with", "your")
CREDENTIAL_WORDS = "token|secret|passw|api.?key|access.?key|auth|credential|bearer|private"
HARMLESS_WORDS = ("commit|revision|checksum|digest|sha1|sha256|md5|hash|uuid|etag|guid|fingerprint|order|invoice|card"
                  "|phone|serial|example")
# Keys of tables and caches, which are names or numbers.
RECORD_KEY = "(?:primary|foreign|sort|partition|cache|public|row|unique|index|shard|composite)[ _-]?keys?"
UUID = "^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
NEAR = 40
# How keys of well-known services begin.
ISSUED_PREFIXES = "^(AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|sk[-_])"
# Code, references and settings that stand where a credential could.
PLACEHOLDER = r"^[<$%{\[(*]|[(\[{]|^(?i:true|false|null|none|nil|undefined|required|optional|changeme|x+)$"
FEATURES = ["length", "transitions", "kinds", "distinct", "digits", "vowels", "dictionary", "path", "placeholder",
            "identifier", "uuid", "assigned", "named", "spaced", "in_url", "inline", "record_key", "credential_near",
            "harmless_near", "issued"]
MASK = "[secret]"


@dataclass
class SecretModel:
    """A forest that judges candidates, and the dictionary it was trained with."""

    forest: RandomForestClassificationModel
    words: tuple[str, ...]


def common_words(docs: DataFrame, most: int = 5000, least_texts: int = 5, text_col: str = "text") -> tuple[str, ...]:
    """The ``most`` words of three or more letters found in most texts, and in ``least_texts`` at least."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}{3,}"), 0))
    found = (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= least_texts).orderBy(F.desc("n"), "word").limit(most))
    return tuple(row.word for row in found.collect())


def _sums_before(lengths: Column, step: int = 256) -> Column:
    """The sum of all earlier elements for each element, adding up whole steps first."""
    def add(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda n, x: n + x)

    def positions(values: Column) -> Column:
        steps = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / step).cast("int")),
                            lambda i: add(F.slice(values, i * step + 1, F.lit(step))))
        return let([steps], lambda whole: F.transform(values, lambda _, i: (
            add(F.slice(whole, F.lit(1), F.floor(i / step).cast("int")))
            + add(F.slice(values, i - i % step + 1, i % step)))))

    return let([lengths], positions)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate in every text: (``id_col``, number, start, value, before, after).

    ``number`` and ``start`` count candidates and characters from 0; ``before`` and
    ``after`` hold up to ``NEAR`` characters around the value.  Null and empty texts
    have none.
    """
    text, pattern = F.col(text_col), F.lit(CANDIDATE)
    found = (docs.where(text.rlike(CANDIDATE))
             .select(F.col(id_col).alias("id"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"),
                     F.split(text, CANDIDATE, -1).alias("between")))
    lengths = F.zip_with("between", "values", lambda a, b: F.length(a) + F.coalesce(F.length(b), F.lit(0)))
    rows = found.withColumn("sums", _sums_before(lengths)).select("id", F.posexplode(F.transform("values", lambda value, i: F.struct(
        value.alias("value"),
        F.concat(F.when(i > 0, F.get("values", i - 1)).otherwise(""), F.get("between", i)).alias("before"),
        F.substring(F.get("between", i + 1), 1, NEAR).alias("after"),
        (F.get("sums", i) + F.length(F.get("between", i))).alias("start")))).alias("number", "one"))
    return rows.select(F.col("id").alias(id_col), "number", F.col("one.start"), F.col("one.value"),
                       F.expr(f"right(one.before, {NEAR})").alias("before"), F.col("one.after"))


def add_features(findings: DataFrame, words: Sequence[str]) -> DataFrame:
    """Add the vector ``features`` to rows with value, before and after.

    ``words`` are the dictionary, besides ``DICTIONARY``: the share of a value made
    of whole words tells names and prose from credentials.
    """
    value, before = F.col("value"), F.lower("before")
    length = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str, of: Column) -> Column:
        return (F.length(of) - F.length(F.regexp_replace(of, pattern, ""))) / length

    runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    known = ", ".join(f"'{word}'" for word in sorted({*DICTIONARY, *words}))
    in_words = F.expr(rf"""aggregate(filter(regexp_extract_all(value, r'\p{{Lu}}?\p{{Ll}}+|\p{{Lu}}+', 0),
                                          w -> lower(w) in ({known})), 0, (n, w) -> n + length(w))""")
    kinds = sum(value.rlike(kind).cast("int") for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    columns = {
        "length": length.cast("double"),
        "transitions": (runs - 1) / length,
        "kinds": kinds.cast("double"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "digits": share("[0-9]", value),
        "vowels": share("[aeiouAEIOU]", value),
        "dictionary": in_words / length,
        "path": value.rlike(r"^[\w.-]*(/[\w.-]+){2,}/?$").cast("double"),
        "placeholder": value.rlike(PLACEHOLDER).cast("double"),
        "identifier": value.rlike("^[a-z]+(?:_[a-z0-9]+)+$").cast("double"),
        "uuid": value.rlike(UUID).cast("double"),
        "assigned": before.rlike(r"""[:=]\s*["']?$""").cast("double"),
        "named": F.col("before").rlike(rf"""{NAMED}["']?$""").cast("double"),
        "spaced": before.rlike(r"[ \t]$").cast("double"),
        "in_url": before.rlike(f"(?:{IN_URL}|{IN_COMMAND})$").cast("double"),
        "inline": before.rlike(r"base64,\s*$").cast("double"),
        "record_key": before.rlike(RECORD_KEY).cast("double"),
        "credential_near": before.rlike(CREDENTIAL_WORDS).cast("double"),
        "harmless_near": F.concat_ws(" ", before, F.lower("after")).rlike(HARMLESS_WORDS).cast("double"),
        "issued": value.rlike(ISSUED_PREFIXES).cast("double")}
    filled = findings.withColumns({name: F.coalesce(c, F.lit(0.0)) for name, c in columns.items()})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled).drop(*FEATURES)


def starter_findings(spark: SparkSession, each: int = 150) -> DataFrame:
    """A made-up set of labelled findings to start from: (value, before, after, is_secret).

    None of the values is a real credential.  Add your own reviewed findings to
    it, or replace it, as they come in.
    """
    hexed, coded = "sha2(id, 256)", "regexp_replace(base64(unhex(sha2(id, 512))), '[=]', '')"
    letters = f"regexp_replace({coded}, '[^A-Za-z]', '')"
    digits = f"translate({hexed}, 'abcdef', '987654')"

    def one_of(*options: str) -> str:
        chosen = ", ".join("'" + option.replace("'", "\\'") + "'" for option in options)
        return f"element_at(array({chosen}), 1 + cast(pmod(xxhash64(id, {len(options)}), {len(options)}) as int))"

    word = one_of("winter", "Dragon", "monkey", "Falcon", "coffee", "Purple", "rocket", "Berlin", "tiger", "Maple", "soccer")
    plain = one_of("the", "to", "is", "a", "required", "you", "important", "never", "success", "that", "for", "people",
                   "patience", "location", "we", "hard", "it", "what", "string", "practice", "and", "der", "les")
    quoted = one_of('password = "', 'db_passwd: "', '"client_secret": "', '"pwd": "', 'API_TOKEN="', "api_key = '",
                    "secret => '", "'access_key': '")
    bare = one_of("PGPASSWORD=", "export APP_PASS=", "pwd=", "auth_token=", "secret_key=", "password=", "api.key=",
                  "<password>", "SMTP_PASS=", "client_secret=")
    spaced = one_of("password: ", "api_key: ", "token = ", "secret: ", "admin_pwd: ", "access_key = ", "passwd = ")
    url = one_of("mysql://app:", "see https://bob:", "redis://:", "amqp://svc:", "mongodb://root:")
    prose = one_of("", "we saw ", "and then the ", "it was called ", "nach dem ", "about ", "with a very ")
    harmless = one_of("fixed in commit ", "sha256 checksum ", "md5 of the file: ", "revision ", "digest=", "uuid: ",
                      "order ", "invoice no. ")
    length = "12 + cast(pmod(xxhash64(id), 37) as int)"
    short = f"concat({word}, left({digits}, 1 + cast(pmod(xxhash64(id), 4) as int)), {one_of('', '!', '', '#x', '$')})"
    kinds = [(value, before, 1) for before in (quoted, bare, spaced, url) for value in (
        f"left({hexed}, {length})", f"left({coded}, {length})", f"left({letters}, {length})", short,
        f"left({coded}, 8)")]
    kinds += [(word, before, 1) for before in (quoted, bare, url)]
    kinds += [(f"concat('AKIA', upper(left({hexed}, 16)))", prose, 1), (f"concat('ghp_', left({letters}, 36))", prose, 1),
              (f"left({coded}, 40)", one_of("auth bearer ", "credentials ", "my private key is ", "the token "), 1)]
    long_words = one_of("internationalization", "Geschwindigkeitsbegrenzung", "state-of-the-art-design", "----------a",
                        "responsibilities/duties", "counterrevolutionaries", "Bundesverfassungsgericht", "once-in-a-lifetime",
                        "incomprehensibilities", "anticonstitutionnellement", "get_user_by_name_or_id")
    kinds += [(f"left({hexed}, 40)", harmless, 0), (hexed, harmless, 0), (f"left({digits}, 16)", harmless, 0),
              (f"left({digits}, 16)", prose, 0), (f"left({digits}, 18)", prose, 0), (long_words, prose, 0),
              (long_words, prose, 0), (f"concat('static/image/page', left({hexed}, 2), '/index')", prose, 0),
              (f"concat('version-main-build-', ascii({hexed}))", "'name = '", 0),
              (plain, one_of("the key: ", "the secret: ", "password: ", "a token: ", "passage: ", "monkey: "), 0),
              (plain, one_of("the key: ", "one secret: ", "key = ", "keyword: ", "compass: "), 0),
              (f"left({digits}, 1 + cast(pmod(xxhash64(id), 4) as int))", one_of("max_tokens=", "tokens: ", "key: ", "passes = "), 0)]
    uuid = f"regexp_replace({hexed}, '^(.{{8}})(....)(....)(....)(.{{12}}).*', '$1-$2-$3-$4-$5')"
    names = one_of("user_id", "account_number", "created_at", "region_code", "item_name_2", "event_date", "parent_id", "email")
    kinds += [(short, one_of("pw: ", "PW=", "curl -u admin:", "wget --user joe:", "userPass = "), 1),
              (f"concat_ws(' ', {word}, left({letters}, 5), {plain}, {word})", one_of('passphrase = "', 'Passphrase: "', "passcode='"), 1),
              (uuid, prose, 0), (uuid, one_of("request_id=", "session ", "id: ", 'trace="'), 0),
              (f"left({hexed}, 40)", one_of("merged ", "at ", "see ", "", "tree ", "parent "), 0),
              (f"left({hexed}, 32)", one_of('ETag: "', "If-None-Match: ", "fingerprint "), 0),
              (f"left({coded}, 60)", one_of("src=data:image/gif;base64,", "url(data:font/woff;base64,"), 0),
              (f"left({coded}, {length})", prose, 0),
              (names, one_of("partition key: ", "sort_key=", "unique key = ", "row_key: ", "cache-key: ", "shard_key="), 0)]
    kinds += [(one_of("your-token-here-1", "example-password-123", "<your-key>", "${SECRET}", "os.environ[", "getpass()",
                      "None", "true", "changeme", "xxxxxxxx", "{{ password }}", "insert-key-here", "test-value"), before, 0)
              for before in (quoted, bare, spaced)]
    rows = spark.range(each).withColumn("id", F.col("id").cast("string"))
    options = F.array(*[F.struct(F.expr(value.replace("(id", f"(concat(id, '/{i}')")).alias("value"),
                                 F.expr(before.replace("(id", f"(concat(id, '/{i}')")).alias("before"),
                                 F.lit(" ").alias("after"), F.lit(float(label)).alias("is_secret"))
                        for i, (value, before, label) in enumerate(kinds)])
    return rows.select(F.inline(options))


def fit_forest(labelled: DataFrame, words: Sequence[str] = (), most_rows: int = 100_000, seed: int = 7) -> SecretModel:
    """Train on labelled findings (value, before, after, is_secret as 0 or 1), with a dictionary of ``words``.

    More than ``most_rows`` rows are cut to that many, chosen by hash.
    """
    chosen = labelled.where("value is not null and is_secret is not null").orderBy(
        F.xxhash64("value", "before")).limit(most_rows)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=40, maxDepth=8, seed=seed)
    return SecretModel(forest.fit(add_features(chosen, words)), tuple(words))


def scan_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id",
                 text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Judge every candidate: (``id_col``, number, start, value, score, is_secret).

    Null and empty texts and empty tables give no rows; the candidates of repeated
    rows appear as often as the rows do, and other columns are not read.
    """
    judged = model.forest.transform(add_features(find_candidates(docs, id_col, text_col), model.words))
    score = vector_to_array("probability")[1]
    return judged.select(id_col, "number", "start", "value", score.alias("score"),
                         (score >= threshold).alias("is_secret"))


def mask_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Replace every secret in the texts by ``MASK`` where it was found; all rows and other text stay."""
    # The text's hash tells apart rows that share an id.
    keyed = docs.withColumn("_row", F.struct(F.col(id_col), F.md5(text_col)))
    found = (scan_secrets(keyed, model, "_row", text_col).groupBy(F.col("_row").alias("_secret_of"))
             .agg(F.sort_array(F.collect_set(F.struct("number", "is_secret"))).alias("_found"))
             .where(F.exists("_found", lambda one: one["is_secret"])))
    # The text is put together again from what lies between candidates and the candidates or their masks.
    values = F.zip_with(F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)), "_found",
                        lambda value, one: F.when(one["is_secret"], F.lit(MASK)).otherwise(value))
    masked = F.array_join(F.zip_with(F.split(text_col, CANDIDATE, -1), values,
                                     lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")
    return (keyed.join(found, F.col("_row") == F.col("_secret_of"), "left")
            .withColumn(text_col, F.when(F.col("_found").isNull(), F.col(text_col)).otherwise(masked))
            .select(*docs.columns))
