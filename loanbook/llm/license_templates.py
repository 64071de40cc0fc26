"""Templates for matching common license texts and license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern. `kind` is a bare `mention`, a `notice` applying it, or its `text`."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


MENTION = "mention"
NOTICE = "notice"
TEXT = "text"

GRANT_MARKUP = f"""{_one_of("licensed", "licenced", "released", "distributed", "published", "available")}
    under {_optional("the terms of")} {_optional(_one_of("the", "a", "an"))}"""
LICENSE_MARKUP = _one_of("license", "licence")
HOLDER_MARKUP = '<<var;name="holder";match=".{1,12}">>'
WORK_MARKUP = _one_of("software", "materials", "work")

GNU_LICENSES = {
    "gpl-2": ("General Public", "GPL", "2"),
    "gpl-3": ("General Public", "GPL", "3"),
    "lgpl-2.1": ("Lesser General Public", "LGPL", "2.1"),
    "lgpl-3": ("Lesser General Public", "LGPL", "3"),
    "agpl-3": ("Affero General Public", "AGPL", "3"),
}

CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
    {WORK_MARKUP} {_optional("and associated documentation files")} (the "{WORK_MARKUP}"), to deal in the {WORK_MARKUP}
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the {WORK_MARKUP}, and to permit persons to whom
    the {WORK_MARKUP} {_one_of("is", "are")} furnished to do so, subject to the following conditions: The
    above copyright notice and this permission notice {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the {WORK_MARKUP}."""

ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: {_optional("1.")}
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {HOLDER_MARKUP} nor the names of
    {_optional("its")} contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""


def _build_gnu_templates(
    label: str, name: str, abbreviation: str, version: str
) -> list[Template]:
    version_markup = _one_of(f"version {version}", f"v{version}", version)
    return [
        Template(
            label,
            NOTICE,
            f"{GRANT_MARKUP} GNU {name} {LICENSE_MARKUP} {version_markup}",
        ),
        Template(
            label,
            NOTICE,
            f"{GRANT_MARKUP} {_optional('GNU')} {abbreviation} {version_markup}",
        ),
        Template(
            label, NOTICE, f"{GRANT_MARKUP} {_optional('GNU')} {abbreviation}v{version}"
        ),
        Template(
            label,
            NOTICE,
            f"""under the terms of the GNU {name} License as published by the Free Software
            Foundation, {_optional("either")} version {version}""",
        ),
    ]


def _build_creative_commons_template(label: str, name: str) -> Template:
    # The version is required because the shorter license names are prefixes of longer ones.
    title_markup = _one_of(label, f"Creative Commons {name}")
    version_markup = _one_of("2.0", "2.5", "3.0", "4.0")
    return Template(
        label,
        NOTICE,
        f"{GRANT_MARKUP} {title_markup} {_optional(LICENSE_MARKUP)} {version_markup}",
    )


LICENSE_TEMPLATES = (
    Template("mit", MENTION, "under the MIT license"),
    Template("apache-2", MENTION, "Apache License, Version 2"),
    Template("cc-by-nc", MENTION, "CC BY-NC"),
    Template("mit", NOTICE, f"{GRANT_MARKUP} MIT {LICENSE_MARKUP}"),
    Template("mit", TEXT, MIT),
    Template("isc", NOTICE, f"{GRANT_MARKUP} ISC {LICENSE_MARKUP}"),
    Template("isc", TEXT, ISC),
    Template(
        "bsd-2-clause",
        NOTICE,
        f"{GRANT_MARKUP} {_one_of('BSD 2-Clause', '2-Clause BSD')}",
    ),
    Template("bsd-2-clause", TEXT, f"{BSD_CONDITIONS} This software is provided"),
    Template(
        "bsd-3-clause",
        NOTICE,
        f"{GRANT_MARKUP} {_one_of('BSD 3-Clause', '3-Clause BSD')}",
    ),
    Template("bsd-3-clause", TEXT, f"{BSD_CONDITIONS} {BSD_NO_ENDORSEMENT}"),
    Template(
        "apache-2",
        NOTICE,
        f"{GRANT_MARKUP} Apache {_optional(LICENSE_MARKUP)} {_optional('Version')} 2.0",
    ),
    Template(
        "mpl-2",
        NOTICE,
        f"the Mozilla Public License, {_one_of('v.', 'Version', '')} 2.0",
    ),
    *(
        template
        for label, names in GNU_LICENSES.items()
        for template in _build_gnu_templates(label, *names)
    ),
    *(
        _build_creative_commons_template(label, name)
        for label, name in CREATIVE_COMMONS.items()
    ),
    Template(
        "cc0",
        NOTICE,
        f"{GRANT_MARKUP} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    Template(
        "unlicense",
        TEXT,
        "free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", NOTICE, "All rights reserved"),
)
