"""Templates for the names and standard notices of well-known licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. Without ``key_phrases``, the full text is one key phrase."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Common short license names, which must match word for word.
NAMES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

OTHER_NAMES = (
    Template("agpl-3", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
)

# Opening sentences of the standard license notices, which often appear with minor variations.
NOTICES = (
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = NAMES + OTHER_NAMES + NOTICES
