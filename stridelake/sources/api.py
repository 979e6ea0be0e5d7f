"""Talking to the REST API from inside a task: sign-in, token refresh, retries and pacing.

Secrets are read on the executor and go only into the sign-in request and the ``Authorization`` header. They
never reach a DataFrame, an address, a plan or a message.
"""

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple, Protocol

TIMEOUT_SECONDS = 30
UNAUTHORIZED = 401

# The environment variable behind each of the settings that have no default.
SETTING_VARIABLES = {
    "base_url": "STRIDELAKE_API_URL",
    "token_url": "STRIDELAKE_TOKEN_URL",
    "credentials": "STRIDELAKE_CREDENTIALS_DIR",
}


@dataclass(frozen=True)
class Request:
    """A GET, or a POST if it has a ``form``."""

    url: str
    token: str | None = field(default=None, repr=False)
    form: dict[str, str] | None = field(default=None, repr=False)


class ApiResponse(NamedTuple):
    """A time-out or a broken connection has neither status nor body."""

    status: int | None
    body: str | None
    retry_after_seconds: float = 0.0

    def json(self) -> object:
        """The parsed body of a successful reply; None for any other."""
        try:
            return (
                json.loads(self.body)
                if self.status and 200 <= self.status <= 299 and self.body
                else None
            )
        except ValueError:
            return None


class Attempt(NamedTuple):
    fetched_at: datetime
    reply: ApiResponse


def send_over_http(request: Request) -> ApiResponse:
    outgoing = urllib.request.Request(
        request.url, json.dumps(request.form).encode() if request.form else None
    )
    if request.form:
        outgoing.add_header("Content-Type", "application/json")
    if request.token:
        outgoing.add_unredirected_header("Authorization", f"Bearer {request.token}")
    try:
        try:
            response = urllib.request.urlopen(outgoing, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            wait = response.headers.get("Retry-After", "")
            return ApiResponse(
                response.status,
                response.read().decode(errors="replace"),
                float(wait) if wait.isdigit() else 0.0,
            )
    except (OSError, http.client.HTTPException):
        return ApiResponse(None, None)


class Credentials(Protocol):
    def read(self, account_id: int) -> dict[str, str] | None:
        """The account's ``client_id``, ``client_secret`` and ``refresh_token``; None if it has none."""

    def rotate(self, account_id: int, refresh_token: str) -> None:
        """Remember the refresh token that the server issued in place of the old one."""


@dataclass(frozen=True)
class CredentialFolder:
    """A folder that executors can reach, with a JSON Lines file ``ACCOUNT_ID.jsonl`` per account.

    Later lines override earlier ones, so a new refresh token is added without rewriting anything.
    """

    path: str

    def read(self, account_id: int) -> dict[str, str] | None:
        try:
            with open(self._file(account_id), encoding="utf-8") as lines:
                return {
                    key: value
                    for line in lines
                    if line.strip()
                    for key, value in json.loads(line).items()
                }
        except FileNotFoundError:
            return None

    def rotate(self, account_id: int, refresh_token: str) -> None:
        with open(self._file(account_id), "a", encoding="utf-8") as lines:
            lines.write("\n" + json.dumps({"refresh_token": refresh_token}))

    def _file(self, account_id: int) -> str:
        return os.path.join(self.path, f"{account_id}.jsonl")


@dataclass(frozen=True)
class ApiSettings:
    """``requests_per_second`` is the cap for each API application, over all ``connections`` together."""

    base_url: str
    token_url: str
    credentials: Credentials
    per_page: int = 10
    max_pages: int = 1
    requests_per_second: float = 1.0
    connections: int = 4
    max_attempts: int = 5
    first_backoff_seconds: float = 1.0
    send: Callable[[Request], ApiResponse] = send_over_http

    @classmethod
    def from_environment(cls, **others) -> "ApiSettings":
        if missing := [
            name for name in SETTING_VARIABLES.values() if name not in os.environ
        ]:
            raise RuntimeError(f"Set {', '.join(missing)} to reach the API.")
        base_url, token_url, folder = (
            os.environ[name] for name in SETTING_VARIABLES.values()
        )
        return cls(base_url, token_url, CredentialFolder(folder), **others)


class RateLimiter:
    """Spaces one task's requests, so that all tasks together stay within each application's cap."""

    def __init__(self, settings: ApiSettings):
        self._interval = settings.connections / settings.requests_per_second
        self._free_at: dict[str, float] = {}

    def wait_for_turn(self, client_id: str) -> None:
        if (wait := self._free_at.get(client_id, 0.0) - time.monotonic()) > 0:
            time.sleep(wait)
        self._free_at[client_id] = time.monotonic() + self._interval

    def hold_back(self, client_id: str, seconds: float) -> None:
        self._free_at[client_id] = max(
            self._free_at[client_id], time.monotonic() + seconds
        )


class AccountSession:
    """One account's requests within one task."""

    def __init__(
        self, settings: ApiSettings, pacer: RateLimiter, account_id: int, client_id: str
    ):
        self._settings, self._pacer = settings, pacer
        self._account_id = account_id
        self._client_id = client_id
        self._token: str | None = None
        self._sign_ins: list[Attempt] = []

    @property
    def signed_in(self) -> bool:
        return self._token is not None

    def sign_in(self) -> int | None:
        """Exchange the refresh token for an access token, and return the status of that."""
        self._token = None
        if (secrets := self._settings.credentials.read(self._account_id)) is None:
            return None
        form = {"grant_type": "refresh_token"} | secrets
        attempts = list(
            self._attempts(lambda: Request(self._settings.token_url, form=form))
        )
        self._sign_ins += [
            Attempt(fetched_at, ApiResponse(reply.status, None))
            for fetched_at, reply in attempts
        ]
        last = attempts[-1]
        grant = last.reply.json()
        if isinstance(grant, dict) and isinstance(grant.get("access_token"), str):
            self._token = grant["access_token"]
            if grant.get("refresh_token") not in (None, secrets.get("refresh_token")):
                self._settings.credentials.rotate(
                    self._account_id, grant["refresh_token"]
                )
        return last.reply.status

    def take_sign_ins(self) -> list[Attempt]:
        """The attempts to sign in since the last call, without their bodies."""
        taken, self._sign_ins = self._sign_ins, []
        return taken

    def get(self, path: str) -> list[Attempt]:
        """Every attempt at ``path``; the last one is the answer. An expired token is refreshed once."""

        def request() -> Request:
            return Request(self._settings.base_url + path, self._token)

        attempts = list(self._attempts(request))
        if attempts[-1].reply.status == UNAUTHORIZED:
            self.sign_in()
            if self.signed_in:
                attempts += self._attempts(request)
        return attempts

    def _attempts(self, request: Callable[[], Request]) -> Iterator[Attempt]:
        for failures in range(self._settings.max_attempts):
            self._pacer.wait_for_turn(self._client_id)
            reply = self._settings.send(request())
            yield Attempt(datetime.now(UTC), reply)
            if reply.status is not None and reply.status != 429 and reply.status < 500:
                return
            backoff = self._settings.first_backoff_seconds * 2**failures
            self._pacer.hold_back(
                self._client_id, max(backoff, reply.retry_after_seconds)
            )
