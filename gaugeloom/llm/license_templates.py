"""Text templates for common licenses and license notices, as (label, template) pairs."""

# License names, matched anywhere in the text.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)


def _gnu_notice(title: str) -> str:
    return f"""is free software: you can redistribute it and/or modify it under the terms of the {title}
        <<beginOptional>>as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>>
        version <<var;name="version";words="2">> of the License<<beginOptional>>, or (at your option) any later
        version<<endOptional>><<endOptional>>"""


def _creative_commons_notice(code: str, title: str) -> str:
    return f"""<<beginOptional>>licensed under <<beginOptional>><<var;name="article";match="a|the">><<endOptional>>
        <<endOptional>><<var;name="license";match="CC BY-{code}|Creative Commons Attribution-{title}">>
        <<beginOptional>><<var;name="version";match="1.0|2.0|2.5|3.0|4.0">><<endOptional>>
        <<beginOptional>>International<<endOptional>> <<beginOptional>>License<<endOptional>>"""


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <<var;name="bullet";words="1">> Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";words="1">> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

# License grants and notices, which also identify the version or restrictions.
LICENSE_NOTICES = (
    (
        "apache-2.0",
        """Licensed <<beginOptional>>to you<<endOptional>> under the Apache License, Version 2.0 <<beginOptional>>(the
        "License"); you may not use this <<var;name="subject";words="2">> except in compliance with the
        License.<<endOptional>>""",
    ),
    (
        "mit",
        """<<beginOptional>>Copyright <<var;name="holder";words="20">><<endOptional>> Permission is hereby granted, free
        of charge, to any person obtaining a copy of <<var;name="subject";words="12">>, to deal in the
        <<var;name="subject";match="Software|Materials">> without restriction, including <<beginOptional>>without
        limitation<<endOptional>> the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies""",
    ),
    ("gpl", _gnu_notice("GNU General Public License")),
    (
        "lgpl",
        _gnu_notice(
            'GNU <<var;name="kind";match="Lesser|Library">> General Public License'
        ),
    ),
    ("agpl", _gnu_notice("GNU Affero General Public License")),
    *(
        (
            f"gpl-{version}.0",
            f"""under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License <<beginOptional>>as
            published by the Free Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>>
            <<var;name="version";match="version {version}|v{version}">>""",
        )
        for version in (2, 3)
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} <<var;name="bullet";words="1">> Neither the name of <<var;name="holder";words="20">> nor
        the names of its contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    (
        "cc-by",
        'Creative Commons Attribution <<var;name="version";match="1.0|2.0|2.5|3.0|4.0|License">>',
    ),
    ("cc-by-nc", _creative_commons_notice("NC", "NonCommercial")),
    ("cc-by-nc-nd", _creative_commons_notice("NC-ND", "NonCommercial-NoDerivatives")),
    ("cc-by-nc-sa", _creative_commons_notice("NC-SA", "NonCommercial-ShareAlike")),
    ("cc-by-nd", _creative_commons_notice("ND", "NoDerivatives")),
    ("cc-by-sa", _creative_commons_notice("SA", "ShareAlike")),
    (
        "all-rights-reserved",
        '<<beginOptional>>Copyright <<var;name="holder";words="12">><<endOptional>> All rights reserved.',
    ),
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
