"""Secret keys. Templates reference keys by name; secrets are passed separately and never printed."""

import hmac
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from types import MappingProxyType

from veilframe.errors import SettingsError


@dataclass(frozen=True)
class Key:
    """Secret key material for hashing, tokenising or shifting."""

    secret: bytes = field(repr=False)

    def __post_init__(self):
        if not isinstance(self.secret, bytes) or not self.secret:
            raise SettingsError("key", ["its secret must be non-empty bytes"])

    def derive(self, purpose: str) -> "Key":
        """Derive an independent subkey for the given purpose.

        The label starts with a byte that is invalid in UTF-8, so hashing a column value can never
        reveal a derived key.
        """
        return Key(hmac.digest(self.secret, b"\xff" + purpose.encode(), "sha256"))

    @property
    def check_value(self) -> str:
        """A short, non-secret fingerprint that identifies the key."""
        return self.derive("check value").secret[:8].hex()


Keyring = Mapping[str, Key]

NO_KEYS: Keyring = MappingProxyType({})


def keyring(**secrets: str | bytes) -> dict[str, Key]:
    """Build a keyring from named secrets, encoding strings as UTF-8."""
    return {
        name: Key(secret.encode() if isinstance(secret, str) else secret)
        for name, secret in secrets.items()
    }


def read_keyring(directory: str) -> dict[str, Key]:
    """Load a keyring from a directory with one file per key, as mounted by secret stores.

    File contents are used verbatim, including any trailing newline.
    """
    if not Path(directory).is_dir():
        raise SettingsError("keyring", [f"there is no folder '{directory}'"])
    files = (path for path in Path(directory).iterdir() if path.is_file())
    return {
        path.name: Key(path.read_bytes())
        for path in files
        if not path.name.startswith(".")
    }
