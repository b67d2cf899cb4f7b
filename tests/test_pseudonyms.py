"""Tests for the analysts' pseudonymized copy. Names, contact details and secrets are fictitious."""

import hmac
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from meterlake.functions.tokens import hmac_sha256
from meterlake.jobs.pseudonyms import publish_pseudonymized
from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import MissingSettingError
from tests.support import (
    NAN,
    assert_rows_equal,
    curated,
    get_data_file_mtimes,
    evaluate_column_function,
    get_physical_plan,
)
from tests.test_maintenance import RUN_DATES, read_curated, make_transaction

SECRET = "made-up-secret"


def reference_token(message: str, secret: str = SECRET) -> str:
    return hmac.new(secret.encode(), message.encode(), "sha256").hexdigest()


@pytest.fixture
def publish(spark, lake, tmp_path):
    customers_df = curated(
        spark, CUSTOMERS, [(42, "Ana", "T", " ÁNA@X.co", "42", RUN_DATES[0])]
    )
    lake.import_runs(
        CUSTOMERS, customers_df.withColumns({"cedula": lit("123"), "estrato": lit("3")})
    )
    lake.import_runs(
        SUPPLIERS, curated(spark, SUPPLIERS, [(7, "Sol", "R", RUN_DATES[0])])
    )
    lake.import_runs(
        TRANSACTIONS,
        curated(
            spark, TRANSACTIONS, [make_transaction(42, 1), make_transaction(None, 1)]
        ),
    )
    defaults = {
        "copy_database": f"{lake.database}_copy",
        "location": str(tmp_path / "copy"),
        "secret": SECRET,
    }
    return lambda **overrides: publish_pseudonymized(
        spark, lake.database, **defaults | overrides
    )


@pytest.mark.parametrize("secret", ["k", "ñ" * 32, "ñ" * 33])
def test_hmac_sha256_matches_standard_library(spark, secret):
    messages = ["", "cliente_id:42", "año ⚡\n" * 500]
    tokens = evaluate_column_function(
        spark, lambda column: hmac_sha256(secret, column), [None, *messages]
    )
    assert tokens == [None, *(reference_token(message, secret) for message in messages)]


def test_publish_keeps_join_keys_consistent_without_leaking_pii_or_secret(
    lake, publish
):
    mtimes_before = get_data_file_mtimes(lake.root)
    assert (
        "estrato"
        not in publish(secret="an earlier one").curated(CUSTOMERS).read().columns
    )
    with patch.object(Table, "save", autospec=True, side_effect=Table.save) as save_spy:
        pseudonymized_lake = publish(allowed=["estrato", "nombre", "comentarios"])
    customer_token = reference_token("cliente_id:42")
    contact_tokens = (
        reference_token("email: Ána@x.co"),
        reference_token("telefono:42"),
    )
    assert_rows_equal(
        read_curated(pseudonymized_lake, CUSTOMERS),
        [(customer_token, "T", *contact_tokens, RUN_DATES[0], "3")],
    )
    expected_transactions = [
        (reference_token("transaccion_id:1"), token, None, None, NAN, 2.0, RUN_DATES[1])
        for token in (customer_token, None)
    ]
    assert_rows_equal(
        read_curated(pseudonymized_lake, TRANSACTIONS), expected_transactions
    )
    assert get_data_file_mtimes(lake.root) == mtimes_before
    written_bytes = b"".join(
        path.read_bytes()
        for path in Path(pseudonymized_lake.root).rglob("*")
        if path.is_file()
    )
    assert SECRET.encode() not in written_bytes
    plan = get_physical_plan(save_spy.call_args.args[1])
    assert "sha2" in plan and not any(
        fragment in plan for fragment in ("363636", "5C5C5C", "Exchange", "Python")
    )


def test_publish_rejects_missing_secret_and_target_inside_source_lake(
    lake, publish, tmp_path
):
    with pytest.raises(MissingSettingError, match="secret"):
        publish(secret="")
    for overrides in (
        {"copy_database": lake.database},
        {"location": f"{lake.root}/co_clientes/copy"},
    ):
        with pytest.raises(ValueError, match="lake's"):
            publish(**overrides)
    assert not (tmp_path / "copy").exists()
