"""Payload encryption and column masking expressions.

The source API seals every payload with AES-128 in ECB mode with PKCS5
padding, Base64 encoded; the key is the first 16 bytes of the SHA-1 digest
of the UTF-8 secret.  The same scheme, under a separate secret, masks
columns reversibly.  Two one-way masks are offered as well: the MD5 hex of
the trimmed text (joinable) and random tokens drawn from a SHA-256 rendering
(not joinable).

All of it uses Spark's built-in ``aes_encrypt``/``aes_decrypt``, ``md5``,
``sha2`` and ``xxhash64`` so the work stays on the executors in generated
code.  The key is derived once on the driver and travels as a literal.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard Base64 alphabet with at most two '=' of padding, length a multiple
# of four; anything else is not a Base64 text.
_STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# Characters at or below U+0020 at either end of a value.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_key(secret: str) -> bytes:
    """AES-128 key: the first 16 bytes of SHA-1 over the UTF-8 secret."""
    return hashlib.sha1(secret.encode("utf-8")).digest()[:16]


def key_literal(secret: str) -> Column:
    return F.lit(bytearray(derive_key(secret)))


def strict_base64(text: Column | str) -> Column:
    """Bytes of a strict Base64 text; null when the text is not Base64."""
    t = _col(text)
    return F.when(t.rlike(_STRICT_BASE64), F.try_to_binary(t, F.lit("base64")))


def decrypt_text(ciphertext: Column | str, secret: str, mode: str = "ECB") -> Column:
    """Plain bytes of a Base64 AES ciphertext, null when it cannot be opened."""
    return F.try_aes_decrypt(
        strict_base64(ciphertext), key_literal(secret), F.lit(mode), F.lit("PKCS")
    )


def encrypt_text(value: Column | str, secret: str, mode: str = "ECB") -> Column:
    """Unbroken Base64 of the AES ciphertext of the value's UTF-8 text."""
    sealed = F.aes_encrypt(_col(value).cast("binary"), key_literal(secret), F.lit(mode), F.lit("PKCS"))
    # Spark's base64 breaks lines every 76 characters; the wire format does not.
    return F.regexp_replace(F.base64(sealed), r"[\r\n]", "")


def md5_trimmed(value: Column | str) -> Column:
    """Lower-case hex MD5 of the text without leading/trailing control or space."""
    return F.md5(F.regexp_replace(_col(value), _EDGE_CONTROL, "").cast("binary"))


def sha256_rendering(value: Column | str) -> Column:
    """96-character SHA-256 rendering: each digest byte as '1' and two hex digits."""
    return F.regexp_replace(F.sha2(_col(value).cast("binary"), 256), "(..)", "1$1")


def random_token(value: Column | str, row_key: list[Column], seed: int = 0, length: int = 32) -> Column:
    """Token of ``length`` characters drawn from the SHA-256 rendering.

    The draws are pseudo-random per row: position i comes from xxhash64 of a
    seed, the row's key and i, so two rows holding the same value get
    different tokens while a retried task reproduces its own.
    """
    rendering = sha256_rendering(value)
    picks = F.transform(
        F.sequence(F.lit(1), F.lit(length)),
        lambda i: F.substring(
            rendering,
            (F.pmod(F.xxhash64(F.lit(seed), *row_key, i), F.lit(96)) + 1).cast("int"),
            1,
        ),
    )
    return F.when(_col(value).isNotNull(), F.array_join(picks, ""))
