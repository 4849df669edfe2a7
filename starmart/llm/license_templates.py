"""License names and notice templates used for license detection."""

from typing import NamedTuple


class LicenseText(NamedTuple):
    label: str
    text: str


# License names, matched as consecutive words anywhere in a text.
NAME_PHRASES = (
    LicenseText("mit", "MIT License"),
    LicenseText("apache", "Apache License"),
    LicenseText("gpl", "General Public License"),
)

# Typical one-line notices for common licenses, and the opening sentences of their standard headers.
NOTICE_TEMPLATES = (
    LicenseText("mit", "Released under the MIT License"),
    LicenseText("mit", "Licensed under the MIT License"),
    LicenseText(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseText("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseText(
        "apache",
        "Licensed to the Apache Software Foundation under one or more contributor license agreements",
    ),
    LicenseText("gpl", "Licensed under the GNU General Public License"),
    LicenseText(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseText("lgpl", "GNU Lesser General Public License"),
    LicenseText("agpl", "GNU Affero General Public License"),
    LicenseText("gfdl", "GNU Free Documentation License"),
    LicenseText(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseText(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseText(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseText(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseText("cc0", "CC0 1.0 Universal"),
    LicenseText("cc-by", "Licensed under CC BY"),
    LicenseText("cc-by", "Creative Commons Attribution License"),
    LicenseText("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseText("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    LicenseText("cc-by-nd", "Licensed under CC BY-ND"),
    LicenseText("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    LicenseText("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseText("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    LicenseText("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    LicenseText(
        "cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike License"
    ),
    LicenseText("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    LicenseText(
        "cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    LicenseText("all-rights-reserved", "All rights reserved"),
)
