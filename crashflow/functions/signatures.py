"""Crash signatures: a name per stack frame, then one signature per crash.

A frame is named by its cleaned function, else `file#line`, else
`module@offset`.  A crash's signature walks its first 30 frame names:
start at the earliest sentinel, skip irrelevant frames, keep prefix frames
up to and including the first ordinary frame, and join with ` | `.
Everything is built from Spark regex and array functions, so no Python
runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashflow.functions.common import col_

# Frames that always mark the top of the stack; a pair (frame, other) applies only when `other` is also on the stack.
DEFAULT_SENTINELS = (
    "_purecall",
    (
        "mozilla::ipc::RPCChannel::Call(IPC::Message*, IPC::Message*)",
        "CrashReporter::CreatePairedMinidumps(void*, unsigned long, nsAString_internal*, nsILocalFile**, nsILocalFile**)",
    ),
)

# Frame names that never take part in a signature (regular expressions, matched at the start).
DEFAULT_IRRELEVANT = (
    r"@0x[0-9a-fA-F]{2,}",
    r"@0x[1-9a-fA-F]",
    r"RaiseException",
    r"_CxxThrowException",
    r"mozilla::ipc::RPCChannel::Call\(IPC::Message\*, IPC::Message\*\)",
    r"KiFastSystemCallRet",
    r"(Nt|Zw)WaitForSingleObject(Ex)?",
    r"(Nt|Zw)WaitForMultipleObjects(Ex)?",
    r"WaitForSingleObjectExImplementation",
    r"WaitForMultipleObjectsExImplementation",
    r"___TERMINATING_DUE_TO_UNCAUGHT_EXCEPTION___",
    r"_NSRaiseError",
    r"mozcrt19.dll@0x.*",
)

# Frame names that are always joined with the next frame (regular expressions, matched at the start).
DEFAULT_PREFIX = (
    r"@0x0",
    r"strchr",
    r"strstr",
    r"strlen",
    r"PL_strlen",
    r"strcmp",
    r"strcpy",
    r"strncpy",
    r".*strdup",
    r"wcslen",
    r"memcpy",
    r"memmove",
    r"memcmp",
    r"memset",
    r".*calloc",
    r"malloc",
    r"realloc",
    r".*free",
    r"arena_dalloc_small",
    r"arena_alloc",
    r"arena_dalloc",
    r"nsObjCExceptionLogAbort(\(.*?\)){0,1}",
    r"libobjc.A.dylib@0x1568.",
    r"objc_msgSend",
    r"_purecall",
    r"PL_DHashTableOperate",
    r"EtwEventEnabled",
    r"RtlpFreeHandleForAtom",
    r"RtlpDeCommitFreeBlock",
    r"RtlpAllocateAffinityIndex",
    r"RtlAddAccessAllowedAce",
    r"RtlQueryPerformanceFrequency",
    r"RtlpWaitOnCriticalSection",
    r"RtlpWaitForCriticalSection",
    r"_PR_MD_ATOMIC_(INC|DEC)REMENT",
    r"nsCOMPtr.*",
    r"nsRefPtr.*",
    r"operator new\([^,\)]+\)",
    r"CFRelease",
    r"objc_exception_throw",
    r"[-+]\[NSException raise(:format:(arguments:)?)?\]",
    r"mozalloc_handle_oom",
    r"nsTArray_base<.*",
    r"nsTArray<.*",
    r"WaitForSingleObject(Ex)?",
    r"WaitForMultipleObjects(Ex)?",
    r"NtUserWaitMessage",
    r"NtUserMessageCall",
    r"mozalloc_abort.*",
    r"NS_DebugBreak_P.*",
    r"PR_AtomicIncrement",
    r"PR_AtomicDecrement",
    r"moz_xmalloc",
    r"__libc_android_abort",
    r"mozilla::ipc::RPCChannel::EnteredCxxStack",
    r"mozilla::ipc::RPCChannel::CxxStackFrame::CxxStackFrame",
    r"mozilla::ipc::RPCChannel::Send",
    r"mozilla::ipc::RPCChannel::Call",
    r"RtlDeleteCriticalSection",
    r"PR_DestroyLock",
)

# Functions whose frame name carries the source line.
DEFAULT_LINE_NUMBER_FUNCTIONS = r"js_Interpret"

SIGNATURE_MAX_LEN = 255
SIGNATURE_FRAMES = 30
FRAMES_TABLE_DEPTH = 10
HANG_PREFIX = "hang | "
DELIMITER = " | "


@dataclass(frozen=True)
class SignatureRules:
    sentinels: tuple = DEFAULT_SENTINELS
    irrelevant: tuple = DEFAULT_IRRELEVANT
    prefix: tuple = DEFAULT_PREFIX
    line_number_functions: str = DEFAULT_LINE_NUMBER_FUNCTIONS
    max_frames: int = SIGNATURE_FRAMES
    max_len: int = SIGNATURE_MAX_LEN

    @property
    def irrelevant_regex(self) -> str:
        return "^(?:" + "|".join(self.irrelevant) + ")"

    @property
    def prefix_regex(self) -> str:
        return "^(?:" + "|".join(self.prefix) + ")"


DEFAULT_RULES = SignatureRules()


def clean_function(function, line_text, rules: SignatureRules = DEFAULT_RULES) -> Column:
    """Normalise a C++ function name: spacing around `*&,`, integer template arguments, line suffix."""
    f = col_(function)
    f = F.when(f.rlike("^(?:" + rules.line_number_functions + ")"), F.concat(f, F.lit(":"), F.coalesce(col_(line_text), F.lit("")))).otherwise(f)
    f = F.regexp_replace(F.regexp_replace(f, r"\s+([*&,])", "$1"), r",\s*", ", ")
    # A number counts as a template argument if nothing but other arguments stands before the closing bracket.
    return F.regexp_replace(f, r"(?<=<|, )\d+[uUlL]*(?=>|,[^()]*>)", "int")


def frame_signature(frame: Column, windows: Column, rules: SignatureRules = DEFAULT_RULES) -> Column:
    """Name of one frame struct (see `stack.frame_structs`)."""
    source_file = F.regexp_extract(frame["source"], r"([^/\\]*)$", 1)
    module = F.when(windows, F.lower(frame["module"])).otherwise(frame["module"])
    offset = F.coalesce(frame["offset"], F.lit(""))
    return (
        F.when(frame["function"].isNotNull(), clean_function(frame["function"], frame["line_text"], rules))
        .when(frame["source"].isNotNull(), F.concat(source_file, F.lit("#"), F.coalesce(frame["line_text"], F.lit(""))))
        .when(frame["module"].isNotNull(), F.concat(module, F.lit("@"), offset))
        .otherwise(F.concat(F.lit("@"), offset))
    )


def signature_from_names(names: Column, is_hang: Column, rules: SignatureRules = DEFAULT_RULES) -> Column:
    """Signature of a crash from its ordered frame names (at most `rules.max_frames` are read)."""
    top = F.slice(names, 1, rules.max_frames)
    positions = []
    for s in rules.sentinels:
        if isinstance(s, tuple):
            name, required = s
            p = F.when(F.array_contains(top, F.lit(required)), F.array_position(top, F.lit(name))).otherwise(F.lit(0))
        else:
            p = F.array_position(top, F.lit(s))
        positions.append(F.when(p > 0, p))
    start = F.coalesce(F.least(*positions), F.lit(1)) if len(positions) > 1 else F.coalesce(positions[0], F.lit(1))
    tail = F.slice(top, start.cast("int"), rules.max_frames)
    relevant = F.filter(tail, lambda x: ~x.rlike(rules.irrelevant_regex))
    first_plain = F.array_position(F.transform(relevant, lambda x: x.rlike(rules.prefix_regex)), F.lit(False))
    kept = F.when(first_plain > 0, F.slice(relevant, F.lit(1), first_plain.cast("int"))).otherwise(relevant)
    sig = F.array_join(kept, DELIMITER)
    sig = F.when(is_hang, F.concat(F.lit(HANG_PREFIX), sig)).otherwise(sig)
    sig = F.when(F.length(sig) > rules.max_len, F.concat(F.substring(sig, 1, rules.max_len - 3), F.lit("..."))).otherwise(sig)
    return F.when(sig == "", F.coalesce(F.get(top, 0), F.lit(""))).otherwise(sig)
